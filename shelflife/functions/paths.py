"""SQL expressions for object names and URIs. Strings are compared exactly, without decoding or path resolution."""

# Valid directory URIs, after trailing slashes are stripped. Neither pattern matches the root of a store.
GCS_DIRECTORY_PATTERN = r"(?s)\Ags://[^/]+/.+\z"
DIRECTORY_URI_PATTERN = (
    r"(?s)\A(?!.*/\.\.?(/|\z))(file://|hdfs://|[a-z][a-z0-9+.-]*://[^/]+)/.+\z"
)

# Object URI built from ``bucket_name`` and ``object_name``. It is non-nullable, so the optimizer adds no null checks
# for joins, each of which would recompute the URI and every expression derived from it.
OBJECT_URI_SQL = "coalesce(concat('gs://', bucket_name, '/', object_name), '')"


def directory_of(path: str) -> str:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    # Slice bytes to avoid scanning each name by character. This is safe because a slash is a single byte in UTF-8.
    directory_bytes = (
        f"octet_length({path}) - octet_length(substring_index({path}, '/', -1))"
    )
    return f"coalesce(string(substring(binary({path}), 1, {directory_bytes})), '')"


def strip_prefix(text: str, *prefix_parts: str) -> str:
    """Strip ``prefix_parts``, which ``text`` is assumed to start with. Returns an empty string if nothing remains."""
    prefix_bytes = " + ".join(f"octet_length({part})" for part in prefix_parts)
    return f"string(substring(binary({text}), {prefix_bytes} + 1))"


def bucket_folder(location: str) -> str:
    """Strip trailing slashes from a catalog location. Returns null unless it is a directory below a bucket root."""

    def directory_or_null(uri: str) -> str:
        # Equivalent to matching GCS_DIRECTORY_PATTERN, but much cheaper than a regex.
        in_bucket = f"startswith({uri}, 'gs://') AND NOT startswith({uri}, 'gs:///')"
        return f"CASE WHEN {in_bucket} AND substring_index({uri}, '/', 3) != {uri} THEN {uri} END"

    trimmed = f"trim(TRAILING '/' FROM {location})"
    return f"if(endswith({location}, '/'), {directory_or_null(trimmed)}, {directory_or_null(location)})"


def dataset_root(directory: str) -> str:
    """Infer the dataset root from a directory path with a trailing slash.

    The root ends before the first partition-like segment: ``column=value``, ``scores_<week>``, a number or date,
    or a hidden name.
    """
    partition_pattern = r"[^/=]*+=[^/]*+|scores_\d[^/]*+|[\d-]*+|[_.][^/]*+"
    return (
        rf"regexp_replace({directory}, r'(?s)(?<!:)/(({partition_pattern})/.*)?\z', '')"
    )
