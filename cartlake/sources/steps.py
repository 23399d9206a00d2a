"""Track completed job steps so that reruns can skip them."""

import re

from cartlake.sources.warehouse import Warehouse

_STEP_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class StepLog:
    """A log of completed steps, stored as one empty marker file per step."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._files = warehouse.files
        self._folder = warehouse.state_path("steps", name)

    def is_done(self, step: str) -> bool:
        return self._files.exists(self._marker(step))

    def mark_done(self, step: str) -> None:
        self._files.write_text(self._marker(step))

    def _marker(self, step: str) -> str:
        if not _STEP_NAME_PATTERN.fullmatch(step):
            raise ValueError(
                f"a step name consists of letters, digits, '_', '.' and '-': {step!r}"
            )
        return f"{self._folder}/{step}"
