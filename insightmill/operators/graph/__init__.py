"""Graph analytics on edge tables with the columns ``src`` and ``dst``. Ids may be integers or strings."""
