"""Base class, options and helpers shared by all stage plans."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from perpupil.sources.inputs import Inputs


@dataclass(frozen=True)
class Options:
    """Configuration options for a pipeline run.

    Attributes:
        use_licence_ids: use the licence ids in payroll; otherwise match all teachers by name.
        reclassify_benefits: treat benefits as non-instructional where all of the teacher's pay is non-instructional.
        mend_entities: resolve conflicting class rows for a student, course or school to the most frequent attributes.
        depreciate: add annual depreciation to the spending matrix.
        expense_fields: ordered fields of the expense export, overriding the defaults.
        class_fields: ordered fields of the class export, overriding the defaults.
    """

    use_licence_ids: bool = True
    reclassify_benefits: bool = False
    mend_entities: bool = False
    depreciate: bool = False
    expense_fields: Sequence[str] | None = None
    class_fields: Sequence[str] | None = None


DEFAULTS = Options()


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even when reports access it concurrently."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with instance.__dict__.setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


class Plan:
    """Base class for one pipeline stage applied to one set of inputs."""

    def __init__(self, inputs: Inputs, options: Options = DEFAULTS) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.options = options

    def correct(self, correction_point: str, df: DataFrame) -> DataFrame:
        """Apply the district-specific corrections for the given point in the pipeline."""
        return self.inputs.corrections.apply(correction_point, df)
