"""General DataFrame operators; the named reports in ``storefront.plans`` set their defaults."""
