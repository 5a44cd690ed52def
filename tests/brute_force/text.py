"""Reference implementations of the text rules, independent of the library's regular expressions."""

import hashlib
import re
import unicodedata
from itertools import accumulate, groupby, takewhile

NATIVE_QUERY_FUNCTION = "Value.NativeQuery"
CLAUSE_KEYWORDS = {"from", "where", "group", "having", "order", "limit", "union"}
KEYWORDS = CLAUSE_KEYWORDS | {"select", "with", "as", "join", "on", "and", "or", "by"}


def md5(value):
    return hashlib.md5(value.encode() if isinstance(value, str) else value).hexdigest()


def is_word(char):
    return char == "_" or unicodedata.category(char)[0] in "LN"


def runs(text, predicate):
    return [(matched, "".join(chars)) for matched, chars in groupby(text, predicate)]


def normalize_newlines(text):
    return text.replace("\r\n", "\n").replace("\r", "\n")


def split_nonblank_lines(text):
    return [
        line.strip() for line in normalize_newlines(text).split("\n") if line.strip()
    ]


def stem(path):
    return path.rpartition("/")[2].rpartition(".")[0]


def is_model_name(path):
    suffix = path.rpartition(".")[2].lower()
    return bool(stem(path)) and suffix in {"m", "pq", "json", "tmdl", "pbism"}


def slugify(name, is_allowed):
    return "".join(
        run if allowed else "_" for allowed, run in runs(name, is_allowed)
    ).strip("_")


def query_file(path):
    return slugify(stem(path).lower(), is_word) + ".sql"


def key(name):
    name = name.lower().strip()
    prefix, underscore, suffix = name.rpartition("_")
    name = prefix if underscore and suffix.isdecimal() else name
    return slugify(name, lambda char: char.isascii() and char.isalnum())


def aliases(path, text):
    names = [stem(path)]
    for marker in ("table", "query", "name:"):
        next_pos = 0
        for match in re.finditer(marker, text, re.IGNORECASE | re.ASCII):
            rest = text[match.end() :]
            in_word = match.start() and is_word(text[match.start() - 1])
            if (
                match.start() < next_pos
                or in_word
                or not (marker == "name:" or rest[:1].isspace())
            ):
                continue
            rest = rest.lstrip()
            rest = rest[1:] if rest[:1] in ("'", '"') else rest
            names.append("".join(takewhile(lambda char: char not in "'\">\r\n", rest)))
            next_pos = len(text) - len(rest) + len(names[-1])
    return {key(name) for name in names} - {""}


def scan_unquoted_chars(text):
    """Return ``(position, char, bracket depth after it)`` for each char outside double quotes."""
    quote_counts = accumulate(char == '"' for char in text)
    unquoted = [
        (pos, char)
        for (pos, char), n in zip(enumerate(text), quote_counts)
        if n % 2 == 0
    ]
    depths = accumulate((char in "([{") - (char in ")]}") for _, char in unquoted)
    return [(pos, char, depth) for (pos, char), depth in zip(unquoted, depths)]


def decode(argument):
    """Decode a Power Query M string expression into ``(sql, placeholders)``."""
    splits = [
        pos
        for pos, char, depth in scan_unquoted_chars(argument)
        if char == "&" and depth == 0
    ]
    sql, placeholders = "", []
    for start, end in zip([-1, *splits], [*splits, len(argument)]):
        rest = argument[start + 1 : end].strip()
        while rest.startswith('"'):
            content, _, rest = rest[1:].partition('"')
            sql += content + ('"' if rest.startswith('"') else "")
            rest = rest.lstrip()
        if rest:
            sql += "{{" + rest + "}}"
            placeholders.append(rest)
    for name, char in ("lf", "\n"), ("cr", "\r"), ("tab", "\t"):
        sql = sql.replace(f"#({name})", char)
    return sql.strip(), placeholders


def calls(text):
    result = []
    for index, match in enumerate(
        re.finditer(re.escape(NATIVE_QUERY_FUNCTION), text or "")
    ):
        open_pos = text.find("(", match.end())
        delimiters = [
            (open_pos + pos, char)
            for pos, char, depth in (
                scan_unquoted_chars(text[open_pos:]) if open_pos >= 0 else []
            )
            if depth == 0 or (char == "," and depth == 1)
        ]
        delimiter_chars = "".join(char for _, char in delimiters[:2])
        call = {
            "call_idx": index,
            "arg_pos": None,
            "arg_len": None,
            "sql": "",
            "slots": [],
        }
        call["status"] = (
            "no_argument" if delimiter_chars.startswith(")") else "malformed"
        )
        if delimiter_chars in (",,", ",)"):
            argument = text[delimiters[0][0] + 1 : delimiters[1][0]]
            call.update(
                status="found", arg_pos=delimiters[0][0] + 2, arg_len=len(argument)
            )
            call["sql"], call["slots"] = decode(argument)
        result.append(call)
    return result


def find_sql_calls(text):
    return [call for call in calls(text) if call["sql"]]


def split_sql_segments(sql):
    """Split SQL into ``(opening delimiter, text)`` segments; plain text has an empty delimiter."""
    result, plain_start, pos = [], 0, 0
    while pos < len(sql):
        opener = next(
            (o for o in ("'", '"', "{{", "/*", "--") if sql.startswith(o, pos)), None
        )
        end = None
        if opener == "--":
            end = pos + len(normalize_newlines(sql[pos:]).partition("\n")[0])
        elif opener:
            closer = {"{{": "}}", "/*": "*/"}.get(opener, opener)
            close_pos = sql.find(closer, pos + len(opener))
            end = close_pos + len(closer) if close_pos >= 0 else None
        if end is None:
            pos += 1
        else:
            result += [("", sql[plain_start:pos]), (opener, sql[pos:end])]
            plain_start = pos = end
    return [segment for segment in [*result, ("", sql[plain_start:])] if segment[1]]


def canonical(sql):
    if sql is None:
        return None
    tokens = []
    for opener, text in split_sql_segments(sql):
        if opener == "{{":
            tokens.append("{{" + text[2:-2].strip() + "}}")
        elif opener in ("'", '"'):
            tokens.append(text)
        else:
            # A double newline is the sentinel for the end of a line comment.
            tokens += [*text.lower(), *(["\n\n"] if opener == "--" else [])]
    groups = [
        (is_space, list(group)) for is_space, group in groupby(tokens, str.isspace)
    ]
    result = []
    for index, (is_space, group) in enumerate(groups):
        if not is_space:
            result += group
        elif 0 < index < len(groups) - 1:
            adjacent_punct = {groups[index - 1][1][-1], groups[index + 1][1][0]} & set(
                ",()=<>+/"
            )
            result.append("\n" if "\n\n" in group else "" if adjacent_punct else " ")
    return "".join(result)


def parse_select_list(sql):
    """Return the outermost SELECT's column names (``*`` for a wildcard), or None if no SELECT."""
    top_level, depth = [], 0
    for opener, text in split_sql_segments(sql):
        tokens = [text] if opener else re.findall(r"\w+|\S", text.lower())
        for token in [] if opener in ("--", "/*") else tokens:
            depth = max(0, depth + (token == "(") - (token == ")"))
            top_level += [] if depth else [token]
    if "select" not in top_level:
        return None
    terminators = "from where group order limit union ;".split()
    select_tokens = takewhile(
        lambda token: token not in terminators,
        top_level[top_level.index("select") + 1 :],
    )
    items = groupby(select_tokens, lambda token: token in (",", "distinct"))
    identifier = r'[^\W\d]\w*|"[^"]*"'
    column_pattern = (
        rf"(?:(?:(?! as ).)+ as |(?:(?:{identifier}) \. )*)({identifier}|\*)"
    )
    matches = (
        re.fullmatch(column_pattern, " ".join(item))
        for is_sep, item in items
        if not is_sep
    )
    return {match[1].strip('"') for match in matches if match}


def first_word(sql):
    for opener, text in split_sql_segments(sql):
        if opener not in ("--", "/*") and text.strip():
            return "".join(takewhile(is_word, text.lstrip())).lower()
    return ""


def house_style(sql):
    result = []
    for opener, text in split_sql_segments(sql):
        if not opener and set(text) & set("'\""):
            raise ValueError("unclosed quote")
        parts = [text] if opener else [run for _, run in runs(text, is_word)]
        for index, part in enumerate(parts):
            if part.isascii() and part.lower() in KEYWORDS:
                parts[index] = part.upper()
                if (
                    part.lower() in CLAUSE_KEYWORDS
                    and index
                    and parts[index - 1][-1].isspace()
                ):
                    parts[index - 1] = parts[index - 1].rstrip() + "\n"
        result += parts
    return "".join(result).strip() + "\n"


def encode(sql, fenced, expressions=()):
    def is_operand(expr):
        valid_start = expr[:1].isascii() and (expr[:1].isalpha() or expr[:1] == "_")
        return expr in expressions or (valid_start and all(map(is_word, expr)))

    close_positions = [pos for pos in range(len(sql)) if sql.startswith("}}", pos)]
    body, pos = [], 0
    while pos < len(sql):
        ends = (
            [end for end in close_positions if end > pos]
            if sql.startswith("{{", pos)
            else []
        )
        end = next(
            (end for end in ends if is_operand(sql[pos + 2 : end].strip())), None
        )
        body.append(
            f'" & {sql[pos + 2 : end].strip()} & "'
            if end
            else sql[pos].replace('"', '""')
        )
        pos = end + 2 if end else pos + 1
    lines = (
        normalize_newlines("".join(body)).removesuffix("\n").split("\n") if sql else []
    )
    if fenced:
        return '"\n{}\n{}"'.format(
            "\n".join("\t" * 4 + line for line in lines), "\t" * 4
        )
    return '"#(lf){}#(lf)"'.format("#(lf)".join(map(str.rstrip, lines)))


def find_source_spans(sql):
    """Return ``(source, start, end)`` for each table reference in the query, excluding CTEs."""
    tokens, pos = [], 0
    for opener, text in split_sql_segments(sql):
        segment_runs = [(False, text)] if opener else runs(text, is_word)
        for is_word_run, run in segment_runs:
            for token in [run] if is_word_run or opener else run:
                is_blank = opener in ("--", "/*") or token.isspace()
                kind = "word" if is_word_run else "blank" if is_blank else opener
                if kind == '"' and tokens and tokens[-1][0] == '"':
                    tokens[-1][2] += len(token)
                else:
                    tokens.append([kind, pos, pos + len(token)])
                pos += len(token)

    def get_text(index):
        return (
            canonical(sql[tokens[index][1] : tokens[index][2]])
            if index < len(tokens)
            else None
        )

    def is_identifier(index):
        return index < len(tokens) and tokens[index][0] in ("word", '"', "{{")

    def next_nonblank(index):
        return next(
            (i for i in range(index + 1, len(tokens)) if tokens[i][0] != "blank"),
            len(tokens),
        )

    cte_names, spans = set(), []
    for index in filter(is_identifier, range(len(tokens))):
        first = last = next_nonblank(index)
        if get_text(first) == "as" and get_text(next_nonblank(first)) == "(":
            cte_names.add(get_text(index))
        if get_text(index) in ("from", "join") and is_identifier(first):
            while get_text(last + 1) == "." and is_identifier(last + 2):
                last += 2
            name = "".join(map(get_text, range(first, last + 1)))
            spans.append((name, tokens[first][1], tokens[last][2]))
    return [span for span in spans if span[0] not in cte_names]


def rename(sql, renames):
    spans = [span for span in find_source_spans(sql) if span[0] in renames]
    for name, start, end in reversed(spans):
        sql = sql[:start] + renames[name] + sql[end:]
    return sql, len(spans)


def build_shingles(canonical_sql):
    tokens = [
        t
        for is_word_run, run in runs(canonical_sql, is_word)
        for t in ([run] if is_word_run else run)
        if t.strip()
    ]
    return set(zip(tokens, tokens[1:], tokens[2:]))


def parse_parameters(text):
    """Parse parameter declarations into ``{name: [value, declaration count, literal span]}``."""
    result, line_start = {}, 0
    for line in (text or "").split("\n"):
        left, equals, right = line.partition("=")
        words = [word for word in left.replace("\t", " ").split(" ") if word]
        if equals and len(words) == 2 and words[0] == "expression":
            if words[1].isascii() and all(map(is_word, words[1])):
                rest = literal = right.lstrip(" \t")
                while rest.startswith('"') and '"' in rest[1:]:
                    rest = rest[1:].partition('"')[2]
                is_closed = rest != literal and not rest.startswith('"')
                start, end = (
                    line_start + len(line) - len(tail) for tail in (literal, rest)
                )
                value = (
                    text[start + 1 : end - 1].replace('""', '"') if is_closed else None
                )
                result.setdefault(words[1], [value, 0, (start, end)])[1] += 1
        line_start += len(line) + 1
    return result


def values(text):
    return {name: parameter[0] for name, parameter in parse_parameters(text).items()}


def retarget(text, url, database):
    if None in (values(text).get("url"), values(text).get("database")):
        return None
    parameters = parse_parameters(text)
    edits = [(parameters["url"][2], url), (parameters["database"][2], database)]
    for (start, end), value in sorted(edits, reverse=True):
        text = text[: start + 1] + value.replace('"', '""') + text[end - 1 :]
    return text


def bind(sql, bindings):
    result, n_bound, n_unbound = "", 0, 0
    while "}}" in sql.partition("{{")[2]:
        prefix, _, rest = sql.partition("{{")
        name, _, sql = rest.partition("}}")
        value = bindings.get(name)
        result += prefix + ("{{" + name + "}}" if value is None else value)
        n_bound = n_bound + (value is not None)
        n_unbound = n_unbound + (value is None)
    return result + sql, n_bound, n_unbound


def lcs_length(old, new):
    row = [0] * (len(new) + 1)
    for old_item in old:
        prev_row = list(row)
        for i, new_item in enumerate(new):
            row[i + 1] = (
                prev_row[i] + 1
                if old_item == new_item
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]
