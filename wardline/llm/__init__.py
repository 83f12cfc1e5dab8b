"""Text preprocessing for LLM training: filtering, deduplication, redaction, mixing, tokenization and packing.

The rest of the library does not depend on this package.
"""

import sys

from wardline.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])
