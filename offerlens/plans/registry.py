"""Job registry for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from offerlens import plans


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all job modules, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__)
    names = (
        f"{plans.__name__}.{info.name}"
        for info in module_infos
        if not (info.ispkg or info.name.startswith("_"))
    )
    modules = [importlib.import_module(name) for name in names if name != __name__]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
