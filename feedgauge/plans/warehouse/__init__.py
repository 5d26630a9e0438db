"""Jobs that load warehouse tables and update them with late-arriving data."""
