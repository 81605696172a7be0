"""Library tests. Tests that use generated tables read them from ``TEST_DATA_DIR``."""
