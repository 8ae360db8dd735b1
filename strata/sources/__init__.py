"""Reading the source extracts and storing warehouse tables."""
