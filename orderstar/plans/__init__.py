"""Jobs that write to a warehouse: loads, merges and published reports."""
