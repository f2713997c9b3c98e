"""Jobs that extract debt lists from landed runs into daily files and the unified table."""
