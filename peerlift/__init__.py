"""Customer segmentation and campaign lift attribution on Spark, for campaigns without a control group."""

from peerlift.config import DateRange, RunConfig

__all__ = ["DateRange", "RunConfig"]
