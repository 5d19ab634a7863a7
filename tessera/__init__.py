"""tessera: Spark jobs for traffic-camera vehicle counts and aspect-based review sentiment.

The package turns decoded video frames and detector boxes into per-frame vehicle-count
messages, ingests those messages from a topic into a count table and reports on it; it
scores shop reviews with linear sentiment heads over encoder vectors, reports on the stored
labels, prepares training data, trains and evaluates challengers and promotes the winner
into the running scoring stream.

Everything is expressed with DataFrame operations so that Catalyst and the executors do
the work; Python runs on executors only around caller-supplied models and codecs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so executors need not
    have it installed (Arrow UDFs and the trainer's chunk steps use it)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
