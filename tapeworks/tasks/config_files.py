"""Convert a collector's YAML configuration to JSON so that Spark can parse it."""

import json

import pyarrow as pa


def entries_as_json(documents: pa.Array) -> pa.Array:
    """Return each document's ``feeds`` entries as JSON, or one empty entry if parsing fails."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading YAML configs needs PyYAML on the executors"
        ) from error

    def parse_entries(document: bytes) -> list[str]:
        try:
            return [
                json.dumps(entry, default=str)
                for entry in yaml.safe_load(document)["feeds"]
            ]
        except (yaml.YAMLError, KeyError, TypeError, ValueError):
            return ["{}"]

    return pa.array(map(parse_entries, documents.to_pylist()), pa.list_(pa.string()))
