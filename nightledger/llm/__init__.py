"""Operators that turn raw documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
