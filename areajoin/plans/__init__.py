"""Physical planning utilities shared by all operators: checkpointing, broadcast joins and skew handling."""
