"""Reports and jobs, each a function of a session and a ``source`` of tables."""
