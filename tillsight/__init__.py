"""Customer analytics on Spark: from invoice lines to a retention action for every customer."""

from tillsight.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
