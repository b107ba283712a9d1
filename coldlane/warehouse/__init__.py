"""DataFrame transformations that build the warehouse tables, from staging to reports."""
