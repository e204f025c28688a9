"""Jobs and queries, each a lazy DataFrame plan over the warehouse model."""
