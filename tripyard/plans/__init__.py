"""The warehouse tables and the reports built over them."""
