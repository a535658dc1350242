"""Editions (versions) of the silver and gold layers, each built from bronze with its own rules."""

from dataclasses import dataclass, replace

from tillflow.filesystem import Folder
from tillflow.functions.dates import DATE_PARSERS
from tillflow.plans.silver import USUAL_DATE_FORMS
from tillflow.sources.lake import Lake

_PUBLISHED = "editions/published"


@dataclass(frozen=True)
class Edition:
    """A version of silver and gold, stored at the lake root (edition 0) or under ``editions``."""

    number: int = 0
    date_forms: tuple[str, ...] = USUAL_DATE_FORMS

    def __post_init__(self):
        if not self.date_forms or not set(self.date_forms) <= set(DATE_PARSERS):
            raise ValueError(f"choose date forms from {', '.join(DATE_PARSERS)}")

    @classmethod
    def current(cls, lake: Lake) -> "Edition":
        """Return the latest published edition, or edition 0 if none has been published."""
        if not (markers := Folder(lake.spark, lake.root).names(_PUBLISHED)):
            return cls()
        number, *date_formats = markers[-1].split("-")
        return cls(int(number), tuple(date_formats))

    @property
    def _name(self) -> str:
        return "-".join([f"{self.number:06d}", *self.date_forms])

    def within(self, lake: Lake) -> Lake:
        """Return the lake scoped to this edition's tables and progress state."""
        return (
            replace(lake, root=f"{lake.root}/editions/{self._name}")
            if self.number
            else lake
        )

    def publish(self, lake: Lake) -> None:
        """Make this the active edition for reads and writes by creating an empty marker."""
        Folder(lake.spark, f"{lake.root}/{_PUBLISHED}/{self._name}").create()
