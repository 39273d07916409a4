"""Entity resolution: identifies records that refer to the same person."""
