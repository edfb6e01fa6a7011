"""DataFrame-to-DataFrame jobs over the request logs; they chain with ``DataFrame.transform``."""
