"""Tables updated incrementally by Structured Streaming as new extract files arrive.

ERP rows can arrive months late and must not be dropped, so no watermark could safely evict
streaming state. Instead, the stored table holds the state and each micro-batch is merged into it.
"""
