"""Generic DataFrame operators, independent of plates, devices and any particular table."""
