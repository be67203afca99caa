"""Table scans and worksheet conforming."""
