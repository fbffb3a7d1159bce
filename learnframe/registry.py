"""Registry of components that settings and saved models name: schemes, filters and flow steps."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any, ClassVar, Generic, TypeVar

from learnframe.errors import SettingsError


@dataclass(frozen=True)
class Configurable:
    """A frozen dataclass whose fields are its options, all of which are JSON-serializable."""

    name: ClassVar[str]

    @property
    def options(self) -> dict[str, Any]:
        return {
            option.name: _to_json_value(getattr(self, option.name))
            for option in fields(self)
        }

    @property
    def options_text(self) -> str:
        return json.dumps(self.options, ensure_ascii=False)

    def to_dict(self) -> dict[str, Any]:
        return {"name": self.name, **self.options}

    def require_at_least(self, minimum: float, *options: str) -> None:
        for option in options:
            if getattr(self, option) < minimum:
                raise SettingsError(
                    f"{option} of {self.name} must be at least {minimum}"
                )


C = TypeVar("C", bound=Configurable)


class Registry(Generic[C]):
    """Maps names to classes for one kind of component."""

    def __init__(self, kind: str) -> None:
        self._what = kind
        self._classes: dict[str, type[C]] = {}

    @property
    def names(self) -> list[str]:
        return sorted(self._classes)

    def register(self, cls: type[C]) -> type[C]:
        """Register a class under its ``name``. Can be used as a decorator."""
        self._classes[cls.name] = cls
        return cls

    def create(self, spec: C | str | Mapping[str, Any]) -> C:
        """Create an instance from a name, or from a mapping of ``name`` and options."""
        if isinstance(spec, Configurable):
            return spec
        options = {"name": spec} if isinstance(spec, str) else dict(spec)
        name = options.pop("name", None)
        if name not in self._classes:
            raise SettingsError(
                f"unknown {self._what} {name!r}; choose from {self.names}"
            )
        return build_from_options(
            self._classes[name], options, f"{self._what} {name!r}"
        )


def build_from_options(cls: type, options: Mapping[str, Any], display_name: str) -> Any:
    """Build a dataclass from a mapping, raising ``SettingsError`` for unknown options."""
    unknown = sorted(set(options) - {option.name for option in fields(cls)})
    if unknown:
        raise SettingsError(f"{display_name} has no options {unknown}")
    return cls(**options)


def _to_json_value(value: Any) -> Any:
    if isinstance(value, Configurable):
        return value.to_dict()
    return (
        [_to_json_value(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )
