"""Generic DataFrame operators that contain no business logic and tolerate key skew."""
