"""DataFrame -> DataFrame steps: shaping, validation, integrity checks and reports."""
