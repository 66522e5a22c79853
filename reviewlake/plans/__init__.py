"""Multi-step jobs over the whole store: the feed import, the SQL-style
integration script and the all-sources procedure.  Each run writes its
result tables to a new folder and never over its own input."""
