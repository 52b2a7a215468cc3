"""staylens: guest-review analytics on Spark.

Complaint-keyword rates, mean scores, tag popularity and co-occurrence, k-means
segments of reviews and hotels, data-quality checks, versioned review tables and
streaming maintenance of the same analyses, all expressed as DataFrame plans.
"""

from staylens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
