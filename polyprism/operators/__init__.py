"""Generic DataFrame operators; every one takes the columns it works on as parameters."""
