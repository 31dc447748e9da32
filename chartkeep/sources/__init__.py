"""Reading raw inputs and reading or writing warehouse tables."""
