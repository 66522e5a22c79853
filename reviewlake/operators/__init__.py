"""DataFrame operators: reports, views, audits, cleaning, validation,
integration, identity resolution, approximate and text analytics."""
