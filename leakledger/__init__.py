"""leakledger: Spark jobs that turn captured leak-site traffic into threat-intelligence tables.

The library works on data a crawler has already stored: HTTP responses, the raw page
store, the capture metadata log and earlier notices. It builds capture records, follows
the per-site link rules, extracts company notices from HTML detail pages and JSON feeds,
keeps a victim registry and reports on crawl health, in batch or with Structured
Streaming. Every job is a DataFrame plan; Python runs only inside Arrow-batched UDFs for
HTML parsing, JSON line parsing, URL resolution and Unicode normalisation.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not import it.

    A job may be started from any folder, with the package on the driver's path only;
    the UDFs and the helpers they call then travel with the task.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
