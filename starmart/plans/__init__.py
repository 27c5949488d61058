"""DataFrame transformations that define the staging and warehouse tables."""
