"""Storage for the dated snapshots of every debt list: the snapshot store, the claim register and CSV archives."""
