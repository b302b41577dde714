"""The library's test suite. ``TEST_DATA_DIR`` points to the folder of sample tables."""
