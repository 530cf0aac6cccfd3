"""Data marts over the gold star schema. Input facts and dimensions must have one row per key."""
