"""Temporary Spark configuration overrides for individual job steps.

Overrides are visible to other threads sharing the session, so they must only affect performance,
never results. Contexts may overlap and exit in any order: a config key is restored to its original
value when the last context overriding it exits.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_LOCK = threading.Lock()
# Values per (session ID, config key): the original first, then active overrides in applied order.
_conf_overrides: dict[tuple[str, str], dict[object, str | None]] = {}
_ORIGINAL_VALUE_KEY = object()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], only_unset: bool = False
) -> Iterator[None]:
    """Override Spark configuration for the duration of the context."""
    token = object()
    session_id = spark._jsparkSession.sessionUUID()
    applied_keys = []
    try:
        with _CONF_LOCK:
            for key, value in settings.items():
                overrides = _conf_overrides.get((session_id, key)) or {
                    _ORIGINAL_VALUE_KEY: spark.conf.get(key, None)
                }
                if not only_unset or overrides[_ORIGINAL_VALUE_KEY] is None:
                    spark.conf.set(key, value)
                    _conf_overrides[session_id, key] = overrides | {token: value}
                    applied_keys.append(key)
        yield
    finally:
        with _CONF_LOCK:
            for key in applied_keys:
                del _conf_overrides[session_id, key][token]
                *previous_values, value = _conf_overrides[session_id, key].values()
                if not previous_values:
                    del _conf_overrides[session_id, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the session has not set explicitly."""
    with session_settings(spark, defaults, only_unset=True):
        yield
