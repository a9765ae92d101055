"""Where the tests find stored tables."""
import os


def data_dir(scale: str) -> str:
    """Folder of stored tables at one scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
