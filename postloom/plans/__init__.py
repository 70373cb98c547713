"""Named reports over a directory of input tables.

Each report is a function that takes a session and that directory, and passes tables to an operator, model or
streaming job. Reports that write output take an ``out`` path, which defaults to scratch space. ``sql`` holds
the equivalent plain SQL queries.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from postloom.plans import ingestion, live, negativity, network, trends
