"""Test suite for policylake. Set ``TEST_DATA_DIR`` to the directory with the sample tables."""
