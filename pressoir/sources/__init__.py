"""Reading stored inputs and writing result tables."""
