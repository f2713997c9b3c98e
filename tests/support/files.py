"""Helpers for inspecting job output files without Spark."""

from pathlib import Path


def read_output_files(output_dir: Path) -> dict[str, bytes]:
    """Recursively read files into a dict keyed by relative path, skipping names that start with ``_`` or ``.``."""
    paths = (
        path.relative_to(output_dir) for path in output_dir.rglob("*") if path.is_file()
    )
    visible_paths = (
        path
        for path in paths
        if not any(name.startswith(("_", ".")) for name in path.parts)
    )
    return {str(path): (output_dir / path).read_bytes() for path in visible_paths}
