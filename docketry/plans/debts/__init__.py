"""Reports on the debt queues: queue positions, amounts owed, wait times and changes between snapshots."""
