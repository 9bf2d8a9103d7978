"""skyframe: Spark jobs for landed weather observations.

Typing of raw reading lines, deduplication and cleaning, daily and monthly
weather tables with a quality gate, per-station analytics, approximate
summaries, store merges, models and Structured Streaming variants — all
expressed as DataFrame plans that Catalyst optimises and partitions.
"""

__version__ = "0.1.0"
