"""Operators that prepare a text corpus for training language models. See ``README.md`` in this directory."""

from txrisk.session import register_module_by_value

register_module_by_value("txrisk")
