"""Plain-Python reference implementation of extract and sync over a set of files."""

from collections import defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

from tests.brute_force import text

canonical = cache(text.canonical)
calls = cache(text.calls)
aliases = cache(text.aliases)


def in_path_order(path):
    return path.split("/")


def report_of(path):
    return path.partition("/")[0]


def parent(path):
    return path.rpartition("/")[0]


def inside(folder, name):
    return f"{folder}/{name}" if folder else name


def get_ancestors(path):
    parts = path.split("/")
    return ["/".join(parts[:depth]) for depth in range(len(parts))]


def get_query_report_dir(query_path):
    return next(
        parent(a)
        for a in reversed(get_ancestors(query_path))
        if a.split("/")[-1] == "queries"
    )


def is_directly_in_queries_dir(query_path):
    return parent(query_path).split("/")[-1] == "queries"


def get_root_report_dir(root):
    return parent(root) if root and root.endswith(".SemanticModel") else root


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def find_sql_calls(model_text):
    return [call for call in calls(model_text) if call["sql"]]


def try_format_sql(sql):
    """Format the SQL and return ``(status, new_sql)``, leaving it unchanged on failure."""
    try:
        new_sql = text.house_style(sql)
    except (TypeError, ValueError):
        return "failed", sql
    return "unchanged" if new_sql == sql else "changed", new_sql


class Corpus:
    """An in-memory file tree with its expected extract and sync results.

    ``files`` and ``queries`` map paths to file contents; ``folders`` holds the explicitly
    listed directories.
    """

    def __init__(self, files, folders=(), queries=None):
        self.files = files
        self.listed_folders = set(folders)
        self.queries = queries or {}
        self.models = {
            path: content for path, content in files.items() if text.is_model_name(path)
        }
        self.folders = {
            a for path in [*files, *folders] for a in get_ancestors(path)
        } | set(folders)
        self.entries = self.folders | set(files)
        self.reports = {report_of(path) for path in self.entries} - {""}

    def with_queries(self, queries):
        return Corpus(self.files, self.listed_folders, queries)

    @cached_property
    def roots(self):
        layouts = {}
        for folder in self.folders - {""}:
            if folder.endswith(".SemanticModel"):
                layouts[folder] = "named"
            elif f"{folder}/Model/tables" in self.entries:
                layouts[folder] = "tables"
            elif f"{folder}/SemanticModel" in self.entries:
                layouts[folder] = "plain"
        return layouts

    def root_of(self, path):
        return next(
            (folder for folder in get_ancestors(path) if folder in self.roots), None
        )

    @cached_property
    def model_dirs(self):
        semantic_model_parents = {
            parent(entry) for entry in self.entries if entry.endswith(".SemanticModel")
        }
        return semantic_model_parents | {
            f for f in self.folders if inside(f, "Model/tables") in self.entries
        }

    @cached_property
    def calls(self):
        return [
            SimpleNamespace(path=path, root=self.root_of(path), **call)
            for path in sorted(self.models, key=in_path_order)
            for call in calls(self.models[path])
        ]

    @cached_property
    def copies(self):
        read_calls = [
            c
            for c in self.calls
            if c.root and text.first_word(c.sql) in ("select", "with")
        ]
        return list(
            group_by_key(read_calls, lambda call: (call.root, call.sql)).values()
        )

    @cached_property
    def catalog(self):
        return [
            SimpleNamespace(
                fingerprint=text.md5(first_call.sql),
                report=report_of(first_call.path),
                report_dir=get_root_report_dir(first_call.root),
                query_file=text.query_file(first_call.path),
                form=canonical(first_call.sql),
                **vars(first_call),
            )
            for first_call, *_ in self.copies
        ]

    @cached_property
    def conflicts(self):
        rows_by_file = group_by_key(
            self.catalog, lambda row: (row.report_dir, row.query_file)
        )
        return {
            file_key: rows for file_key, rows in rows_by_file.items() if len(rows) > 1
        }

    @cached_property
    def published(self):
        """The query files after publishing, as ``{query_path: (sql_text, origin)}``."""
        refreshed_dirs = {
            get_root_report_dir(root) for root in self.roots if not self.root_of(root)
        }
        refreshed_dirs -= {report_dir for report_dir, _ in self.conflicts}
        retained_queries = {
            path: (sql, "kept")
            for path, sql in self.queries.items()
            if not (
                is_directly_in_queries_dir(path)
                and get_query_report_dir(path) in refreshed_dirs
            )
        }
        return retained_queries | {
            inside(row.report_dir, f"queries/{row.query_file}"): (
                row.sql + "\n",
                "written",
            )
            for row in self.catalog
            if row.report_dir in refreshed_dirs
        }

    def is_syncable(self, query_path):
        return (
            is_directly_in_queries_dir(query_path)
            and get_query_report_dir(query_path) in self.model_dirs
        )

    @cached_property
    def beneath(self):
        """Map each folder to its descendant model files that contain a call, in path order."""
        result = defaultdict(list)
        for path in sorted(self.models, key=in_path_order):
            for folder in get_ancestors(path) if calls(self.models[path]) else []:
                result[folder].append(path)
        return result

    @cached_property
    def matches(self):
        """The model file matched to each query, as ``{query_path: (path, match_kind, n_candidates)}``."""
        result = {}
        get_query_file = cache(text.query_file)
        for query_path in filter(self.is_syncable, self.queries):
            paths, key = self.beneath[get_query_report_dir(query_path)], text.key(
                text.stem(query_path)
            )
            name_matches = [
                p for p in paths if query_path.endswith("/" + get_query_file(p))
            ]
            alias_matches = [p for p in paths if key in aliases(p, self.models[p])]
            if name_matches or alias_matches:
                kind = "name" if name_matches else "alias"
                result[query_path] = (
                    (name_matches + alias_matches)[0],
                    kind,
                    len({*name_matches, *alias_matches}),
                )
        return result

    @cached_property
    def rivals(self):
        """Map each matched model file to its readable query paths, in ascending order."""
        readable_paths = sorted(
            path for path in self.matches if self.queries[path] is not None
        )
        return group_by_key(
            readable_paths, lambda query_path: self.matches[query_path][0]
        )

    @cached_property
    def pairs(self):
        """Map each query path to its drift check and patch, for models with exactly one SQL call."""
        result = {}
        for path, query_paths in self.rivals.items():
            model_text = self.models[path]
            for query_path in (
                query_paths if len(find_sql_calls(model_text)) == 1 else []
            ):
                [call], sql = find_sql_calls(model_text), self.queries[query_path]
                is_fenced = any(
                    suffix.lstrip().startswith("=")
                    and suffix.lstrip()[1:].lstrip().startswith("```")
                    for suffix in model_text.lower().split("source")[1:]
                )
                argument = ("\n" if is_fenced else " ") + text.encode(
                    sql, is_fenced, call["slots"]
                )
                start = call["arg_pos"] - 1
                result[query_path] = SimpleNamespace(
                    path=path,
                    call=call,
                    drifted=canonical(call["sql"]) != canonical(sql),
                    style="fenced" if is_fenced else "inline",
                    new_text=model_text[:start]
                    + argument
                    + model_text[start + call["arg_len"] :],
                    safe=canonical(text.decode(argument)[0]) == canonical(sql),
                )
        return result

    @cached_property
    def outcomes(self):
        """The sync result for each query, as ``{query_path: (path, status, new_text)}``."""
        return {query_path: self._outcome(query_path) for query_path in self.queries}

    @cached_property
    def updates(self):
        """The model files updated by sync, as ``{path: (query_path, new_text)}``."""
        return {
            path: (query_path, new_text)
            for query_path, (path, _, new_text) in self.outcomes.items()
            if new_text
        }

    @cached_property
    def parameter_files(self):
        suffix = ".SemanticModel/definition/expressions.tmdl"
        return {
            path: content
            for path, content in self.files.items()
            if path.endswith(suffix)
        }

    def values_of(self, root):
        path = f"{root}/definition/expressions.tmdl"
        return text.values(self.files[path]) if path in self.parameter_files else None

    def _outcome(self, query_path):
        if not self.is_syncable(query_path):
            return None, "not_syncable", None
        if self.queries[query_path] is None:
            return None, "unreadable", None
        if query_path not in self.matches:
            return None, "unmatched", None
        path = self.matches[query_path][0]
        pair = self.pairs.get(query_path)
        if not pair:
            return (
                path,
                "multi_call" if find_sql_calls(self.models[path]) else "no_call",
                None,
            )
        checks = {
            "superseded": self.rivals[path][-1] != query_path,
            "unchanged": not pair.drifted,
            "no_text_change": pair.new_text == self.models[path],
            "unsafe_patch": not pair.safe,
        }
        status = next((name for name, applies in checks.items() if applies), "updated")
        return path, status, pair.new_text if status == "updated" else None
