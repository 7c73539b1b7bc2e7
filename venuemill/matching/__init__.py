"""Entity resolution: find records that describe the same venue but have different keys."""
