"""Column expressions shared by the loads and the reports."""
