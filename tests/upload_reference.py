"""A plain-Python reading of the upload rules, used to check the Spark jobs."""

import io
import math
import re
import zipfile

TRAIN = ["train.csv", "training.csv", "train_data.csv"]
TEST = ["test.csv", "testing.csv", "test_data.csv"]
COLS = ["id", "SMILES", "Tg", "FFV", "Tc", "Density", "Rg"]
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def latest(rows):
    best = {}
    for r in rows:
        k = r["path"]
        if k not in best or (r["modified"], r["file_id"]) > (best[k]["modified"], best[k]["file_id"]):
            best[k] = r
    return list(best.values())


def documents(r):
    name = r["path"].rsplit("/", 1)[-1]
    if name.endswith(".zip"):
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
                return [(i.filename.rsplit("/", 1)[-1], zf.read(i)) for i in zf.infolist()
                        if i.filename.endswith(".csv")]
        except Exception:
            return []
    return [(name, r["content"])]


def lines(raw):
    text = raw.decode("utf-8", errors="replace")
    if text.startswith("﻿"):
        text = text[1:]
    *ended, rest = text.split("\n")
    out = [ln[:-1] if ln.endswith("\r") else ln for ln in ended] + [rest]
    return [ln for ln in out if ln != ""]


def fields(line):
    """Standard CSV fields of one line: double quotes group, doubled quotes escape."""
    out, cur, inq, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if inq:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                inq = False
            else:
                cur.append(ch)
        elif ch == ",":
            out.append("".join(cur))
            cur = []
        elif ch == '"' and not cur:
            inq = True
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return out


def value(v):
    t = v.strip().lower()
    if t in ("", "nan", "n/a"):
        return True, None
    if t in ("inf", "-inf"):
        return True, float(t)
    if NUM.match(v.strip()):
        return True, float(v.strip())
    return False, None


def good_rows(raw, columns):
    """Line number, id, SMILES and values of the lines that follow the rules."""
    ls = lines(raw)
    header = fields(ls[0]) if ls else []
    for n, ln in enumerate(ls[1:] if all(c in header for c in columns) else [], start=1):
        f = fields(ln)
        rec = dict(zip(header, f))
        if len(f) == len(columns) and re.match(r"^[+-]?[0-9]+$", rec["id"].strip()):
            vals = [value(rec[c]) for c in columns[2:]]
            if all(ok for ok, _ in vals):
                yield n, int(rec["id"].strip()), rec["SMILES"], *[v for _, v in vals]


def ingest(rows):
    return [(r["file_id"], *good) for r in latest(rows) for member, raw in documents(r) if member in TRAIN
            for good in good_rows(raw, COLS)]


def submissions(rows):
    """Each folder's scoring rows with the means of its training rows."""
    folders = {}
    for r in sorted(latest(rows), key=lambda r: (r["modified"], r["file_id"])):
        folders.setdefault(r["path"].rsplit("/", 1)[0], {}).update(documents(r))
    out = []
    for folder, files in folders.items():
        train, test = (next((files[n] for n in names if n in files), None) for names in (TRAIN, TEST))
        if train is None or test is None:
            continue
        finite = [[v for v in column if v is not None and math.isfinite(v)]
                  for column in list(zip(*good_rows(train, COLS)))[3:] or [()] * 5]
        means = [sum(c) / len(c) if len(c) >= 5 else 0.0 for c in finite]
        out += [(folder, n, i, *means) for n, i, _ in good_rows(test, COLS[:2])]
    return out
