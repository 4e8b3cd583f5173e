"""Generic DataFrame operators, independent of the booking domain."""
