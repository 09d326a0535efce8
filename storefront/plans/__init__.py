"""Named analyses over a :class:`~storefront.sources.store.Store`, with their default parameters."""
