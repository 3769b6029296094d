"""Complete jobs. Each ``*(spark, folder)`` function reads the named tables of
``folder`` and returns its result as a DataFrame; the ``run_*`` functions
are file-to-file entry points taking input and output locations."""
