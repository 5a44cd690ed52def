"""Expected rows for each named query with an exact result, as tuples in column order."""

import functools
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import text
from tests.brute_force.corpus import (
    Corpus,
    aliases,
    get_ancestors,
    canonical,
    get_query_report_dir,
    get_root_report_dir,
    try_format_sql,
    group_by_key,
    in_path_order,
    inside,
    is_directly_in_queries_dir,
    parent,
    report_of,
    find_sql_calls,
)

EXACT_QUERY_NAMES = []


def exact(method):
    EXACT_QUERY_NAMES.append(method.__name__)
    return method


def by_event(event):
    return event.event_at, event.event_id


def by_commit(revision):
    return revision.committed_at, revision.revision_id


def by_start(run):
    return run.started_at, run.run_id


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


class ExpectedResults:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    @functools.cache
    def rows(self, table_name):
        """Read a table and return its deduplicated rows."""
        rows = pq.read_table(f"{self.data_dir}/{table_name}.parquet").to_pylist()
        return [
            SimpleNamespace(**row)
            for row in {tuple(r.values()): r for r in rows}.values()
        ]

    @cached_property
    def stored(self):
        return Corpus(
            {row.path: row.text for row in self.rows("report_files") if not row.is_dir},
            [row.path for row in self.rows("report_files") if row.is_dir],
            {row.query_path: row.sql_text for row in self.rows("query_files")},
        )

    @cached_property
    def contents(self):
        return {
            r.path: r.content
            for r in self.rows("upload_files")
            if r.content is not None
        }

    @cached_property
    def uploaded(self):
        decoded = {
            path: data.decode(errors="ignore") for path, data in self.contents.items()
        }
        queries = {
            path: (
                text.normalize_newlines(content)
                if content.encode() == self.contents[path]
                else None
            )
            for path, content in decoded.items()
            if path.endswith(".sql") and "queries" in path.split("/")[:-1]
        }
        return Corpus(
            {
                path: text.normalize_newlines(content)
                for path, content in decoded.items()
            },
            (),
            queries,
        )

    @cached_property
    def events(self):
        return group_by_key(
            sorted(self.rows("file_events"), key=by_event), lambda event: event.path
        )

    @cached_property
    def revisions(self):
        return group_by_key(
            sorted(self.rows("query_revisions"), key=by_commit), lambda r: r.query_path
        )

    @cached_property
    def runs(self):
        return group_by_key(
            sorted(self.rows("refresh_runs"), key=by_start), lambda run: run.query_path
        )

    @cached_property
    def requests(self):
        """The active deployment requests, grouped by report."""
        active_ids = {row[0] for row in self.validate_targets() if row[1] == "active"}
        rows = [
            row for row in self.rows("deploy_targets") if row.target_id in active_ids
        ]
        return group_by_key(rows, lambda row: row.report)

    @exact
    def discover_roots(self):
        for root, layout in self.stored.roots.items():
            yield root, report_of(root), layout, get_root_report_dir(root), bool(
                self.stored.root_of(root)
            )

    @exact
    def assign_model_files(self):
        for path in self.stored.models:
            root = self.stored.root_of(path)
            yield path, report_of(path), root, get_root_report_dir(root)

    @exact
    def locate_calls(self):
        return [
            (c.path, c.call_idx, c.status, c.arg_pos, c.arg_len)
            for c in self.stored.calls
        ]

    @exact
    def extract_calls(self, corpus=None):
        for call in (corpus or self.stored).calls:
            if call.sql:
                yield call.path, call.call_idx, call.sql, " & ".join(call.slots), None
            elif call.status == "malformed":
                yield call.path, call.call_idx, None, None, "malformed"

    @exact
    def classify_statements(self):
        for path, call_idx, sql, _, _ in self.extract_calls():
            if sql:
                keyword = text.first_word(sql)
                yield path, call_idx, keyword, keyword in ("select", "with")

    @exact
    def audit_call_counts(self):
        for path, file_calls in group_by_key(
            self.stored.calls, lambda call: call.path
        ).items():
            n_calls = sum(bool(call.sql) for call in file_calls)
            n_malformed = sum(call.status == "malformed" for call in file_calls)
            if n_calls != 1:
                yield path, "multi_call" if n_calls else "no_call", len(
                    file_calls
                ), n_calls, n_malformed

    @exact
    def name_queries(self):
        for path in self.stored.models:
            query_file = text.query_file(path)
            model_key = text.key(text.stem(path))
            query_key = text.key(query_file[:-4])
            yield path, query_file, model_key, query_key, model_key == query_key != ""

    @exact
    def duplicate_calls(self):
        for first, *duplicates in self.stored.copies:
            group_fields = (
                first.root,
                text.md5(first.sql),
                first.path,
                first.call_idx,
                len(duplicates) + 1,
            )
            yield from (
                (call.path, call.call_idx, *group_fields) for call in duplicates
            )

    @exact
    def name_conflicts(self):
        for file_key, rows in self.stored.conflicts.items():
            paths = sorted({row.path for row in rows}, key=in_path_order)
            yield *file_key, len(rows), len(paths), len(
                {row.root for row in rows}
            ), "\n".join(paths)

    @exact
    def extract_catalog(self, corpus=None):
        return [
            (
                r.root,
                r.fingerprint,
                r.report,
                r.report_dir,
                r.path,
                r.call_idx,
                r.query_file,
                r.sql,
            )
            for r in (corpus or self.stored).catalog
        ]

    @exact
    def extract_named_reports(self):
        files = group_by_key(self.stored.files.items(), lambda item: report_of(item[0]))
        folders = group_by_key(self.stored.listed_folders, report_of)
        for report in {row.report for row in self.rows("deploy_targets")} - {None}:
            corpus, found = (
                Corpus(dict(files[report]), folders[report]),
                report in self.stored.reports,
            )
            is_own_root = found and not corpus.roots
            if is_own_root:
                corpus.roots[report] = "own"
            n_roots = sum(not corpus.root_of(root) for root in corpus.roots)
            yield report, found, is_own_root, n_roots, len(corpus.catalog), len(
                corpus.conflicts
            )

    @cached_property
    def after_events(self):
        rows = list(self.apply_file_events())
        return Corpus(
            {r[0]: r[3] for r in rows if not r[2]}, [r[0] for r in rows if r[2]]
        )

    @exact
    def update_catalog(self):
        old_catalog, new_catalog = (
            {(row.root, row.fingerprint): row for row in corpus.catalog}
            for corpus in (self.stored, self.after_events)
        )
        for key in old_catalog.keys() | new_catalog.keys():
            old = old_catalog.get(key)
            new = new_catalog.get(key)
            if not (old and new) or (old.path, old.call_idx) != (
                new.path,
                new.call_idx,
            ):
                change = "added" if not old else "removed" if not new else "moved"
                yield *key, change, old and old.path, new and new.path, (
                    new or old
                ).query_file

    @exact
    def publish_query_files(self):
        return [
            (path, get_query_report_dir(path), *fields)
            for path, fields in self.stored.published.items()
        ]

    @exact
    def publish_named_reports(self):
        stored = self.stored
        target_reports = {row.report for row in self.rows("deploy_targets")}
        corpus = Corpus(
            {
                path: content
                for path, content in stored.files.items()
                if report_of(path) in target_reports
            },
            [
                path
                for path in stored.listed_folders
                if report_of(path) in target_reports
            ],
            stored.queries,
        )
        corpus.roots.update(
            dict.fromkeys(corpus.reports - set(map(report_of, corpus.roots)), "own")
        )
        yield from (
            (path, origin, sql) for path, (sql, origin) in corpus.published.items()
        )
        query_dirs = {
            inside(get_root_report_dir(x), "queries")
            for x in corpus.roots
            if not corpus.root_of(x)
        }
        nonempty_dirs = {
            folder for path in corpus.published for folder in get_ancestors(path)
        }
        yield from ((path, "empty_folder", None) for path in query_dirs - nonempty_dirs)

    @exact
    def extract_landed_report(self):
        row_counts = Counter(row.report for row in self.rows("report_files"))
        largest_report = max(
            row_counts, key=lambda report: (row_counts[report], report)
        )
        return [row for row in self.extract_catalog() if row[2] == largest_report]

    @cached_property
    def republished(self):
        """The readable query files after running a full extract both before and after the file events."""
        initial_queries = {
            path: sql for path, (sql, _) in self.stored.published.items()
        }
        final_queries = self.after_events.with_queries(initial_queries).published
        return {
            path: sql for path, (sql, _) in final_queries.items() if sql is not None
        }

    @exact
    def publish_changed_reports(self):
        for path in self.stored.published.keys() | self.republished.keys():
            old = self.stored.published.get(path, [None])[0]
            new = self.republished.get(path)
            if old != new:
                yield path, (
                    "added" if old is None else "removed" if new is None else "changed"
                ), new

    @exact
    def preview_extract(self):
        old = self.stored.queries
        new = self.stored.published
        for path in old.keys() | new.keys():
            sql, origin = new.get(path, (None, None))
            checks = {
                "added": path not in old,
                "removed": path not in new,
                "kept": origin == "kept",
                "same": sql == old.get(path),
                "layout_lost": canonical(sql) == canonical(old.get(path)),
                "edit_lost": True,
            }
            yield path, get_query_report_dir(path), next(filter(checks.get, checks))

    @exact
    def format_queries(self):
        for path, sql in self.stored.queries.items():
            status, new_sql = try_format_sql(sql)
            error = "the file is not valid UTF-8" if sql is None else "unclosed quote"
            yield path, status, new_sql, error if status == "failed" else None

    @exact
    def canonical_sql(self):
        return [(path, canonical(sql)) for path, sql in self.stored.queries.items()]

    @exact
    def encode_queries(self):
        for path, sql in self.stored.queries.items():
            yield path, *(
                None if sql is None else text.encode(sql, fenced)
                for fenced in (False, True)
            )

    @exact
    def syncable_queries(self):
        for path in self.stored.queries:
            is_direct = is_directly_in_queries_dir(path)
            has_model = get_query_report_dir(path) in self.stored.model_dirs
            yield path, get_query_report_dir(
                path
            ), is_direct, has_model, is_direct and has_model

    @exact
    def model_aliases(self):
        for path in self.stored.beneath[""]:
            yield from (
                (path, alias) for alias in aliases(path, self.stored.models[path])
            )

    @exact
    def match_queries(self):
        return [
            (query_path, *match) for query_path, match in self.stored.matches.items()
        ]

    @exact
    def unmatched_queries(self):
        corpus = self.stored
        for query_path, (_, status, _) in corpus.outcomes.items():
            if status == "unmatched":
                canonical_sql, report_dir = canonical(
                    corpus.queries[query_path]
                ), get_query_report_dir(query_path)
                matching_paths = [
                    path
                    for path in corpus.beneath[report_dir]
                    if any(
                        canonical(call["sql"]) == canonical_sql
                        for call in find_sql_calls(corpus.files[path])
                    )
                ]
                yield query_path, report_dir, len(matching_paths), next(
                    iter(matching_paths), None
                )

    @exact
    def competing_queries(self):
        for path, query_paths in self.stored.rivals.items():
            canonical_sqls = [
                canonical(self.stored.queries[query]) for query in query_paths
            ]
            for query, sql in (
                zip(query_paths, canonical_sqls) if len(query_paths) > 1 else []
            ):
                yield query, path, query_paths[-1], query != query_paths[
                    -1
                ], sql != canonical_sqls[-1], len(query_paths)

    @exact
    def uncovered_models(self):
        corpus = self.stored
        matched_paths = {path for path, _, _ in corpus.matches.values()}
        catalog_paths = {row.path for row in corpus.catalog}
        for path, n_reads in Counter(
            c.path for group in corpus.copies for c in group
        ).items():
            report_dir = get_root_report_dir(corpus.root_of(path))
            expected_path = inside(report_dir, f"queries/{text.query_file(path)}")
            checks = {
                "not_syncable": report_dir not in corpus.model_dirs,
                "name_taken": expected_path in corpus.queries,
                "duplicate": path not in catalog_paths,
                "not_exported": True,
            }
            if path not in matched_paths:
                yield path, expected_path, next(filter(checks.get, checks)), n_reads

    @exact
    def detect_drift(self):
        for query_path, pair in self.stored.pairs.items():
            canonical_sqls = canonical(pair.call["sql"]), canonical(
                self.stored.queries[query_path]
            )
            yield query_path, pair.path, pair.call[
                "call_idx"
            ], *canonical_sqls, pair.drifted

    @exact
    def patch_models(self):
        pairs = self.stored.pairs.items()
        return [
            (query, p.path, p.style, p.new_text, p.safe)
            for query, p in pairs
            if p.drifted
        ]

    @exact
    def patch_landed_models(self):
        return self.patch_models()

    @exact
    def audit_model_columns(self):
        def get_column_state(selected_columns, column):
            if selected_columns is None:
                return "no_select"
            return (
                "returned"
                if column in selected_columns
                else "star" if "*" in selected_columns else "absent"
            )

        for path, (query_path, _) in self.stored.updates.items():
            sqls = (
                self.stored.pairs[query_path].call["sql"],
                self.stored.queries[query_path],
            )
            select_lists = [text.parse_select_list(sql) for sql in sqls]
            raw_columns = re.findall(
                r"(?m)^\s*sourceColumn:(.*)", self.stored.models[path]
            )
            for column in {
                re.sub(r"""^(['"])(.*)\1$""", r"\2", x.strip()) for x in raw_columns
            } - {""}:
                states = [
                    get_column_state(selected_columns, column)
                    for selected_columns in select_lists
                ]
                was_selected, is_selected = (
                    state in ("returned", "star") for state in states
                )
                yield path, column, query_path, *states, was_selected and not is_selected

    @exact
    def sync_queries(self):
        return [
            (path, get_query_report_dir(path), *outcome)
            for path, outcome in self.stored.outcomes.items()
        ]

    @exact
    def write_synced_models(self):
        for path, content in self.stored.models.items():
            update = self.stored.updates.get(path)
            yield path, report_of(path), bool(update), *(update or (None, content))

    @exact
    def concurrent_edits(self):
        for query_path, pair in self.stored.pairs.items():
            last_event = self.events.get(pair.path, [None])[-1]
            last_revision = self.revisions.get(query_path, [None])[-1]
            current_calls = (
                find_sql_calls(last_event.text) if last_event else [pair.call]
            )
            model_sql = (
                canonical(current_calls[0]["sql"]) if len(current_calls) == 1 else None
            )
            query_sql = canonical(
                last_revision.sql_text
                if last_revision
                else self.stored.queries[query_path]
            )
            checks = {
                "gone": (last_event and last_event.is_delete)
                or (last_revision and last_revision.is_delete),
                "unusable": None in (model_sql, query_sql),
                "in_step": model_sql == query_sql,
                "query_ahead": model_sql == canonical(pair.call["sql"]),
                "model_ahead": query_sql == canonical(pair.call["sql"]),
                "conflict": True,
            }
            yield query_path, pair.path, next(filter(checks.get, checks))

    @exact
    def run_summary(self):
        corpus = self.stored
        report_metrics = [(row.report, "extracted") for row in corpus.catalog]
        for path, sql in corpus.queries.items():
            status = corpus.outcomes[path][1]
            status = (
                status if status in ("updated", "unchanged", "unmatched") else "skipped"
            )
            query_metrics = "checked", "format " + try_format_sql(sql)[0], status
            report_metrics += [(report_of(path), metric) for metric in query_metrics]
        counts = Counter(report_metrics) + Counter(
            ("", metric) for _, metric in report_metrics
        )
        metric_names = ["extracted", "checked", "format changed", "format failed"]
        metric_names += ["updated", "unchanged", "unmatched", "skipped"]
        for report in {"", *corpus.reports, *map(report_of, corpus.queries)}:
            yield "report" if report else "total", report, *(
                counts[report, name] for name in metric_names
            )

    @exact
    def scan_model_files(self):
        for path, content in self.uploaded.models.items():
            size = len(self.contents[path])
            decoded = self.contents[path].decode(errors="ignore")
            yield path, report_of(path), content, size, size - len(decoded.encode())

    @exact
    def scan_query_files(self):
        for path, sql in self.uploaded.queries.items():
            file_name = path.split("/")[-1]
            yield path, report_of(path), get_query_report_dir(
                path
            ), file_name, is_directly_in_queries_dir(path), sql

    @exact
    def rescan_folder_tree(self):
        uploaded = self.uploaded
        first_scan_at = datetime(2026, 3, 1)
        modified_paths = {
            row.path
            for row in self.rows("upload_files")
            if row.uploaded_at >= first_scan_at
        }
        opened_paths = modified_paths & {*uploaded.models, *uploaded.queries}
        yield from (
            (path, report_of(path), True, 0, False) for path in uploaded.folders - {""}
        )
        for path, content in self.contents.items():
            yield path, report_of(path), False, len(content), path in opened_paths

    @exact
    def setup_uploaded_reports(self):
        published = self.uploaded.published
        results = {
            p: try_format_sql(sql and text.normalize_newlines(sql))
            for p, (sql, _) in published.items()
        }
        synced = self.uploaded.with_queries(
            {path: sql for path, (_, sql) in results.items()}
        )
        for query_path, (status, sql) in results.items():
            path, sync_status, _ = synced.outcomes[query_path]
            yield query_path, published[query_path][1], sql, status, sync_status, path

    def tree_with(self, new_texts, without=()):
        contents = self.contents | {
            path: content.encode() for path, content in new_texts.items()
        }
        for path in contents.keys() - without:
            yield path, path in new_texts, len(contents[path]), text.md5(contents[path])

    @exact
    def extract_folder_tree(self):
        published = self.uploaded.published
        written = {
            path: sql
            for path, (sql, origin) in published.items()
            if origin == "written"
        }
        return self.tree_with(
            written, without=self.uploaded.queries.keys() - published.keys()
        )

    @exact
    def format_folder_tree(self):
        results = {
            path: try_format_sql(sql) for path, sql in self.uploaded.queries.items()
        }
        changed = {
            path: sql for path, (status, sql) in results.items() if status == "changed"
        }
        return self.tree_with(changed)

    @exact
    def sync_folder_tree(self):
        return self.tree_with(
            {path: new_text for path, (_, new_text) in self.uploaded.updates.items()}
        )

    @exact
    def retarget_folder_tree(self):
        target_reports = {row.report for row in self.rows("deploy_targets")}
        statuses = {}
        new_texts = {}
        for path, content in self.uploaded.parameter_files.items():
            if report_of(path) in target_reports:
                new_text = text.retarget(content, "dev.example.test", "tenant_17")
                statuses[path] = {None: "missing_parameter", content: "unchanged"}.get(
                    new_text, "retargeted"
                )
                new_texts |= {path: new_text} if statuses[path] == "retargeted" else {}
        for path, _, *size_and_checksum in self.tree_with(new_texts):
            yield path, statuses.get(path, "untouched"), *size_and_checksum

    @exact
    def merge_uploads(self):
        old = self.stored.models
        new = self.uploaded.models
        uploaded_paths = {row.path for row in self.rows("upload_files")}
        uploaded_reports = set(map(report_of, uploaded_paths))
        for path, content in new.items():
            matched_status = "unchanged" if old.get(path) == content else "updated"
            yield path, matched_status if path in old else "inserted", content
        for path in old.keys() - new.keys():
            is_deleted = (
                report_of(path) in uploaded_reports and path not in uploaded_paths
            )
            yield (path, "deleted", None) if is_deleted else (path, "kept", old[path])

    @exact
    def apply_file_events(self):
        for row in self.rows("report_files"):
            if row.path not in self.events:
                yield row.path, row.report, row.is_dir, row.text, row.modified_at, None
        for *_, latest in self.events.values():
            if not latest.is_delete:
                yield latest.path, latest.report, False, latest.text, latest.event_at, latest.event_id

    @exact
    def model_parameters(self):
        for path, content in self.stored.parameter_files.items():
            for name, (value, n_declared, _) in text.parse_parameters(content).items():
                yield path, name, parent(parent(path)), value, n_declared

    @exact
    def audit_placeholders(self):
        for call in self.stored.calls:
            for name, n_uses in Counter(call.slots if call.root else []).items():
                declared_params = self.stored.values_of(call.root)
                params = declared_params or {}
                checks = {
                    "expression": not (name.isascii() and name.isidentifier()),
                    "no_parameter_file": declared_params is None,
                    "bound": params.get(name) is not None,
                    "not_text": name in params,
                    "wrong_case": name.lower() in map(str.lower, params),
                    "missing": True,
                }
                status = next(filter(checks.get, checks))
                yield call.path, call.call_idx, name, call.root, n_uses, status

    @exact
    def unused_parameters(self):
        references = {
            (folder, token)
            for call in self.stored.calls
            for _, token in text.runs(" ".join(call.slots), text.is_word)
            for folder in get_ancestors(call.path)
        }
        for path, name, root, value, _ in self.model_parameters():
            if name not in ("url", "database") and (root, name) not in references:
                yield path, name, root, value

    @exact
    def bind_parameters(self):
        for row in self.stored.catalog:
            params = self.stored.values_of(row.root) or {}
            yield row.root, row.fingerprint, *text.bind(row.sql, params)

    @exact
    def validate_targets(self):
        deployable_reports = set(map(report_of, self.stored.parameter_files))
        valid_targets = []
        for row in self.rows("deploy_targets"):
            required_fields = row.report, row.env, row.url, row.db_name
            if not all((value or "").strip() for value in required_fields):
                yield row.target_id, "incomplete", None
            elif row.report not in deployable_reports:
                report_exists = row.report in self.stored.reports
                yield row.target_id, (
                    "no_parameter_file" if report_exists else "unknown_report"
                ), None
            else:
                valid_targets.append(row)
        for rows in group_by_key(
            valid_targets, lambda r: (r.report, r.env, r.db_name)
        ).values():
            latest = max(
                rows, key=lambda r: (r.requested_at or datetime.min, r.target_id)
            )
            for row in rows:
                yield row.target_id, (
                    "active" if row is latest else "superseded"
                ), latest.target_id

    @exact
    def audit_connections(self):
        for path, content in self.stored.parameter_files.items():
            url, db_name = text.values(content).get("url"), text.values(content).get(
                "database"
            )
            requests = self.requests[report_of(path)]
            db_matches = [r.target_id for r in requests if r.db_name == db_name]
            exact_matches = [
                r.target_id for r in requests if (r.url, r.db_name) == (url, db_name)
            ]
            if None in (url, db_name):
                result = "incomplete", None
            elif db_matches:
                result = "on_target" if exact_matches else "wrong_url", min(
                    exact_matches or db_matches
                )
            else:
                result = "wrong_database" if requests else "no_target", None
            yield path, report_of(path), url, db_name, *result

    @exact
    def retarget_parameters(self):
        for path, content in self.stored.parameter_files.items():
            for r in self.requests[report_of(path)]:
                new_text = text.retarget(content, r.url, r.db_name)
                status = "unchanged" if new_text == content else "retargeted"
                status = "missing_parameter" if new_text is None else status
                yield r.target_id, path, r.report, r.env, r.db_name, status, new_text

    @exact
    def onboard_tenants(self):
        corpus = self.stored
        for path in corpus.updates.keys() | corpus.parameter_files.keys():
            stored_text = corpus.files[path]
            synced_text = corpus.updates.get(path, (None, stored_text))[1]
            for r in self.requests[report_of(path)]:
                new_text = path in corpus.parameter_files and text.retarget(
                    synced_text, r.url, r.db_name
                )
                new_text = new_text or synced_text
                if new_text != stored_text:
                    change = "parameters" if synced_text == stored_text else "both"
                    change = "sql" if new_text == synced_text else change
                    yield r.target_id, path, r.env, r.db_name, change, new_text

    @exact
    def release_readiness(self):
        corpus = self.stored
        outcomes_by_path = {
            path: [run.outcome for run in runs if run.outcome in ("ok", "failed")]
            for path, runs in self.runs.items()
        }
        error_statuses = "missing", "wrong_case", "not_text"
        failures_per_check = (
            [call.path for call in corpus.calls if call.status == "malformed"],
            [min(row.report for row in rows) for rows in corpus.conflicts.values()],
            [
                p
                for p, o in corpus.outcomes.items()
                if o[1] not in ("unchanged", "not_syncable")
            ],
            [r[0] for r in self.audit_placeholders() if r[5] in error_statuses],
            [
                path
                for path, outcomes in outcomes_by_path.items()
                if outcomes[-1:] == ["failed"]
            ],
        )
        counters = [Counter(map(report_of, paths)) for paths in failures_per_check]
        for report in corpus.reports:
            counts = [counter[report] for counter in counters]
            yield report, *counts, not any(counts)

    @cached_property
    def forms(self):
        return group_by_key(self.stored.catalog, lambda row: row.form)

    @exact
    def shared_queries(self):
        for canonical_sql, rows in self.forms.items():
            reports = {row.report for row in rows}
            raw_sqls = {row.sql for row in rows}
            first_path = min((row.path for row in rows), key=in_path_order)
            if len(reports) > 1:
                yield text.md5(canonical_sql), canonical_sql, len(reports), len(
                    rows
                ), len(raw_sqls), first_path

    @exact
    def query_variants(self):
        queries = self.stored.queries
        paths = [
            path
            for path, sql in queries.items()
            if sql is not None and is_directly_in_queries_dir(path)
        ]
        for file_name, file_paths in group_by_key(
            paths, lambda path: path.split("/")[-1]
        ).items():
            variants = group_by_key(file_paths, lambda path: canonical(queries[path]))
            most_common = min(
                variants.items(), key=lambda item: (-len(item[1]), item[0])
            )[1]
            if len(variants) > 1:
                yield file_name, len(file_paths), len(variants), len(most_common), min(
                    most_common, key=in_path_order
                )

    @exact
    def report_families(self):
        edges = {
            (rows[0].report, row.report) for rows in self.forms.values() for row in rows
        }
        components = find_connected_components(
            {row.report for row in self.stored.catalog}, edges
        )
        return [
            (report, min(component), len(component))
            for report, component in components.items()
        ]

    @exact
    @functools.cache
    def near_duplicate_queries(self):
        shingle_sets = [(text.md5(sql), text.build_shingles(sql)) for sql in self.forms]
        shingle_sets = sorted(
            (item for item in shingle_sets if item[1]), key=lambda item: len(item[1])
        )
        pairs = []
        for index, (left_hash, left_shingles) in enumerate(shingle_sets):
            for right_hash, right_shingles in shingle_sets[index + 1 :]:
                if 5 * len(left_shingles) < 4 * len(right_shingles):
                    break
                intersection_size = len(left_shingles & right_shingles)
                union_size = (
                    len(left_shingles) + len(right_shingles) - intersection_size
                )
                if 5 * intersection_size >= 4 * union_size:
                    pairs.append(
                        (
                            *sorted([left_hash, right_hash]),
                            intersection_size / union_size,
                        )
                    )
        return pairs

    @exact
    def near_duplicate_groups(self):
        usage_counts = {text.md5(sql): len(rows) for sql, rows in self.forms.items()}
        edges = [pair[:2] for pair in self.near_duplicate_queries()]
        for sql_hash, group in find_connected_components(usage_counts, edges).items():
            yield sql_hash, usage_counts[sql_hash], min(
                group, key=lambda h: (-usage_counts[h], h)
            ), len(group)

    @exact
    def frequent_sql_lines(self):
        sqls = [sql for sql in self.stored.queries.values() if sql is not None]
        counts = Counter(
            line
            for sql in sqls
            for line in set(map(str.lower, text.split_nonblank_lines(sql)))
        )
        min_count = len(sqls) / 200
        return [
            (line, n)
            for line, n in counts.items()
            if len(line) >= 20 and n >= min_count
        ]

    @cached_property
    def readers(self):
        """The queries that read each source table, as ``{source: [(catalog_row, n_refs)]}``."""
        result = defaultdict(list)
        for row in self.stored.catalog:
            for source, n_refs in Counter(
                span[0] for span in text.find_source_spans(row.sql)
            ).items():
                result[source].append((row, n_refs))
        return result

    @exact
    def source_tables(self):
        for source, readers in self.readers.items():
            yield from (
                (row.root, row.fingerprint, source, n_refs) for row, n_refs in readers
            )

    @exact
    def source_impact(self):
        for source, readers in self.readers.items():
            reports = {row.report for row, _ in readers}
            databases = [r.db_name for report in reports for r in self.requests[report]]
            yield source, len(readers), len(reports), len(databases), len(
                set(databases)
            )

    @exact
    def rename_source_tables(self):
        renames = {"core.parcels": "core.packages", "core.calendar": "mart.fiscal_days"}
        edits = {
            p: text.rename(sql, renames)
            for p, sql in self.stored.queries.items()
            if sql
        }
        edited_queries = self.stored.queries | {
            path: sql for path, (sql, _) in edits.items()
        }
        outcomes = self.stored.with_queries(edited_queries).outcomes
        return [
            (p, n, sql, outcomes[p][1], outcomes[p][0])
            for p, (sql, n) in edits.items()
            if n
        ]

    @cached_property
    def dependencies(self):
        result = {}
        for root, paths in group_by_key(
            self.stored.models, self.stored.root_of
        ).items():
            table_refs = {path: f'#"{text.stem(path)}"' for path in paths}
            for path in paths if root else []:
                content = self.stored.models[path] or ""
                result[path] = {dep for dep in paths if table_refs[dep] in content} - {
                    path
                }
        return result

    @exact
    def refresh_order(self):
        levels, pending = {}, dict(self.dependencies)
        while ready := [
            path for path, deps in pending.items() if deps <= levels.keys()
        ]:
            for path in ready:
                levels[path] = max(
                    (levels[dep] + 1 for dep in pending.pop(path)), default=0
                )
        for path, deps in self.dependencies.items():
            yield path, self.stored.root_of(path), len(deps), levels.get(path)

    @exact
    def downstream_tables(self):
        edges = [
            (path, dep) for path, deps in self.dependencies.items() for dep in deps
        ]
        edges_by_upstream = group_by_key(edges, lambda edge: edge[1])
        for changed_path in self.stored.updates:
            hops, queue = {changed_path: 0}, [changed_path]
            for node in queue:
                for path, _ in edges_by_upstream[node]:
                    if path not in hops:
                        hops[path] = hops[node] + 1
                        queue.append(path)
                        yield changed_path, path, hops[path]

    @exact
    def query_history(self):
        for path, revisions in self.revisions.items():
            states = [r.is_delete or (r.sql_text,) for r in revisions]
            changes = [
                r
                for r, state, prev_state in zip(revisions, states, [None, *states])
                if state != prev_state
            ]
            end_times = [change.committed_at for change in changes[1:]] + [None]
            versions = [
                (change, valid_to)
                for change, valid_to in zip(changes, end_times)
                if not change.is_delete
            ]
            for version, (change, valid_to) in enumerate(versions, 1):
                yield path, version, change.revision_id, change.sql_text, change.committed_at, valid_to

    @exact
    def restore_queries(self, as_of=datetime(2026, 2, 15)):
        snapshot = {path: (sql, None) for path, sql in self.stored.queries.items()}
        for path, revisions in self.revisions.items():
            for r in revisions:
                if r.committed_at <= as_of:
                    snapshot[path] = (
                        None if r.is_delete else (r.sql_text, r.revision_id)
                    )
        return [(path, *fields) for path, fields in snapshot.items() if fields]

    @exact
    def classify_revisions(self):
        for path, revisions in self.revisions.items():
            queries = self.stored.queries
            baseline = SimpleNamespace(
                revision_id=None,
                is_delete=path not in queries,
                sql_text=queries.get(path),
            )
            for old, new in zip([baseline, *revisions], revisions):
                checks = {
                    "deleted": new.is_delete,
                    "added": old.is_delete,
                    "unreadable": None in (old.sql_text, new.sql_text),
                    "identical": old.sql_text == new.sql_text,
                    "layout": canonical(old.sql_text) == canonical(new.sql_text),
                    "change": True,
                }
                yield new.revision_id, path, old.revision_id, next(
                    filter(checks.get, checks)
                )

    @exact
    def revision_origins(self):
        revisions_by_id = {row.revision_id: row for row in self.rows("query_revisions")}
        for revision_id, origin in revisions_by_id.items():
            depth = 0
            while origin.parent_id in revisions_by_id and depth <= len(revisions_by_id):
                origin = revisions_by_id[origin.parent_id]
                depth = depth + 1
            if depth > len(revisions_by_id):
                yield revision_id, None, None, None, False
            else:
                is_complete = origin.parent_id is None
                yield revision_id, origin.revision_id, origin.query_path, depth, is_complete

    @exact
    def blame_failed_refreshes(self):
        for path, runs in self.runs.items():
            for run in (run for run in runs if run.outcome == "failed"):
                revisions = self.revisions.get(path, [])
                prior_edits = [r for r in revisions if r.committed_at <= run.started_at]
                prior_runs = [
                    r
                    for r in runs
                    if r.env == run.env and r.started_at < run.started_at
                ]
                successes = [r for r in prior_runs if r.outcome == "ok"]
                last_edit = [None, *prior_edits][-1]
                last_ok = [None, *successes][-1]
                is_suspect = bool(
                    last_edit
                    and last_ok
                    and last_edit.committed_at > last_ok.started_at
                )
                yield run.run_id, path, last_edit and last_edit.revision_id, last_ok and last_ok.run_id, is_suspect

    @exact
    def stream_upload_catalog(self):
        return self.extract_catalog(self.uploaded)

    @exact
    def stream_call_index(self):
        latest_texts = {
            path: e[-1].text for path, e in self.events.items() if not e[-1].is_delete
        }
        for path, call_idx, sql, _, error in self.extract_calls(Corpus(latest_texts)):
            yield path, call_idx, self.events[path][-1].event_id, sql, error

    def sql_changes(self):
        """Yield ``(event, old_sqls, new_sqls)`` for each event that changes a model's canonical SQL."""
        for path, events in self.events.items():
            versions = [
                self.stored.models.get(path),
                *(not e.is_delete and e.text for e in events),
            ]
            states = [
                [canonical(call["sql"]) for call in find_sql_calls(content)]
                for content in versions
            ]
            for event, old_sqls, new_sqls in zip(events, states, states[1:]):
                if old_sqls != new_sqls and text.is_model_name(path):
                    yield event, old_sqls, new_sqls

    @exact
    def stream_model_sql_changes(self):
        for event, old_sqls, new_sqls in self.sql_changes():
            change = (
                "added" if not old_sqls else "removed" if not new_sqls else "edited"
            )
            yield event.event_id, event.path, event.event_at, event.author_id, change

    @exact
    def renamed_models(self):
        changes = sorted(self.sql_changes(), key=lambda change: by_event(change[0]))
        for event, removed_sqls, _ in (change for change in changes if not change[2]):
            additions = [
                e
                for e, old, new in changes
                if (e.report, old, new) == (event.report, [], removed_sqls)
            ]
            following = [e for e in additions if e.event_at >= event.event_at][:1]
            preceding = [e for e in additions if e.event_at <= event.event_at][-1:]
            candidates = [e for e in following + preceding if e.path != event.path]
            gaps = [(abs(e.event_at - event.event_at), e.path) for e in candidates]
            gaps = [(gap, path) for gap, path in gaps if gap <= timedelta(hours=1)]
            if gaps:
                paths = event.path, min(gaps, key=lambda item: item[0])[1]
                yield event.event_id, *paths, *map(text.query_file, paths)

    @exact
    def refresh_retries(self):
        def get_retry_outcome(run):
            outcomes = (
                candidate.outcome
                for candidate in self.runs[run.query_path]
                if (candidate.env, candidate.db_name) == (run.env, run.db_name)
                and timedelta(0)
                < candidate.started_at - run.started_at
                <= timedelta(minutes=15)
            )
            return next(
                (outcome for outcome in outcomes if outcome in ("ok", "failed")), None
            )

        failed_runs = [
            run for run in self.rows("refresh_runs") if run.outcome == "failed"
        ]
        for key, runs in group_by_key(
            failed_runs, lambda run: (run.query_path, run.env)
        ).items():
            retry_counts = Counter(map(get_retry_outcome, runs))
            yield *key, len(runs), retry_counts["ok"], retry_counts["failed"]

    @exact
    def stream_format_edits(self):
        upserts = [row for row in self.rows("query_revisions") if not row.is_delete]
        return [
            (row.revision_id, row.query_path, *try_format_sql(row.sql_text))
            for row in upserts
        ]

    @exact
    def stream_sync_edits(self):
        latest_queries = self.restore_queries(datetime.max)
        outcomes = self.stored.with_queries(
            {path: sql for path, sql, _ in latest_queries}
        ).outcomes
        return [
            (path, revision_id, *outcomes[path])
            for path, _, revision_id in latest_queries
        ]

    @exact
    def stream_edit_sessions(self):
        commits = sorted(self.rows("query_revisions"), key=by_commit)
        for (author, report), author_commits in group_by_key(
            commits, lambda r: (r.author_id, r.report)
        ).items():
            sessions = [author_commits[:1]]
            for previous, current in zip(author_commits, author_commits[1:]):
                if current.committed_at - previous.committed_at > timedelta(minutes=30):
                    sessions.append([])
                sessions[-1].append(current)
            for session in sessions if author is not None else []:
                time_range = session[0].committed_at, session[-1].committed_at
                yield author, report, *time_range, len(session), len(
                    {r.query_path for r in session}
                )

    @exact
    def stream_edit_validation(self):
        for edit in self.rows("query_revisions"):
            validation_runs = [
                (run.run_id, run.outcome)
                for run in self.runs.get(edit.query_path, [])
                if run.outcome in ("ok", "failed")
                and timedelta(0)
                <= run.started_at - edit.committed_at
                <= timedelta(hours=24)
            ]
            if not edit.is_delete:
                yield edit.revision_id, edit.query_path, *[
                    *validation_runs,
                    (None, "unchecked"),
                ][0]

    @exact
    def stream_retarget_requests(self):
        for (
            target_id,
            path,
            _,
            env,
            db_name,
            status,
            new_text,
        ) in self.retarget_parameters():
            yield env, db_name, path, target_id, status, new_text

    @exact
    def stream_refresh_failures(self):
        def get_window_key(run):
            return run.env, run.started_at.replace(minute=0, second=0, microsecond=0)

        for key, runs in group_by_key(
            self.rows("refresh_runs"), get_window_key
        ).items():
            n_failed = sum(run.outcome == "failed" for run in runs)
            n_late = sum(
                run.received_at - run.started_at > timedelta(hours=1) for run in runs
            )
            yield *key, len(runs), n_failed, n_late, max(
                get_valid_durations(runs), default=None
            )


def get_valid_durations(runs):
    """Return the sorted durations of successful runs, excluding null and negative values."""
    durations = [
        run.duration_ms
        for run in runs
        if run.outcome == "ok" and run.duration_ms is not None
    ]
    return sorted(duration for duration in durations if duration >= 0)
