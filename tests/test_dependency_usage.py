"""Imported modules and the packages behind them; all sources are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repolens.functions.modules import add_imported_modules, package_of
from repolens.operators.dependency_usage import dependency_usage

SOURCES = [
    ("import 'a'; import \"b\"", "a b"),
    ("import x from 'a'\nimport * as y from 'b'\nimport z, {q as r, 'odd name' as s} from \"c\"", "a b c"),
    ("import{a}from'a';export*from'b';export * as n from 'c';export {\n  x, // it's\n  y,\n} from 'd'", "a b c d"),
    ("import type { T } from 'a'; export type { U } from 'b'; import fs = require('c')", "a b c"),
    ("import /* from 'no' */ x from /* 'no' */ 'a'", "a"),
    ("const a = require('a'), b = await import(\n  // why\n  'b' /* so */ , {with: {type: 'json'}})", "a b"),
    ("f(...require('a')); x = [require(\"b\")]", "a b"),
    ("require('a' + b); require(`c`); import(`d`); obj.require('e'); myrequire('f'); $require('g'); #require('h')", ""),
    ("// require('a')\n/* import 'b' */ 'require(\"c\")'; \"import 'd'\"; `require('e')`", ""),
    ("a = /require('b')/; b = /[/'\"]/.test(c) || require('d'); s.replace(/'/g, require('e'))", "d e"),
    ("x = a / b; y = require('c') / d; i++ / 2; z = require('e')", "c e"),
    ("x => /'/.test(x); return /\"/ && require('a')", "a"),
    ("`${require('a')} ${`${require('b')}`} require('c') \\${require('d')}`; require('e')", "a b e"),
    ("`${xs.map(x => { if (x) { return `it's ${x}}` } })}`; require('a'); `don't`; require('b')", "a b"),
    ("`${ {a: '}'}.a } import 'x' ${ /}`/ } `; import 'a'", "a"),
    ("<p>Don't</p>\n<b></b>; <Foo a={b} /><Bar c={require('a')} />", "a"),
    ("export default x\nimport y from 'a'\nexport const from = 'b'; import.meta.url; ({import: 'c', from: 'd'})", "a"),
    ("'it\\'s require(\\'a\\')'; 'two \\\nlines require(\"b\")'; require('c')", "c"),
    ("//x\rrequire('a')\r//require('b')\r\nrequire('c')", "a c"),
    ("/* open require('a')", ""), ("`open require('a')", ""), ("", ""), (None, ""),
    ("import {" + "name,\n" * 50_000 + "} from 'a'; x = `" + "text ${y} " * 50_000 + "`; require('b')", "a b"),
    ("x = '" + "y" * 1_000_000 + "';" + "f(1)/2;" * 100_000 + "require('a')", "a"),
]


def test_imported_modules(spark):
    rows = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SOURCES)], "id int, code string")
    got = {r.id: sorted(r.modules) for r in add_imported_modules(rows, "code", "modules").collect()}
    wrong = [(str(s)[:200], want, got[i]) for i, (s, want) in enumerate(SOURCES) if got[i] != want.split()]
    assert not wrong


@pytest.mark.parametrize(("module", "package"), [
    ("a", "a"), ("a/b/c", "a"), ("@s/a", "@s/a"), ("@s/a/b", "@s/a"), ("@s", "@s"), ("fs", "fs"), ("node:fs", None),
    ("https://x.org/a.js", None), ("./a", None), ("..", None), ("/a", None), ("#a", None), ("", None), ("a/b:c", "a")])
def test_package_of_a_module(spark, module, package):
    assert spark.range(1).select(package_of(F.lit(module))).first()[0] == package


OLD, NEW = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
FILES = [
    ("r", "package.json", '{"dependencies": {"a": "1", "unused": "2", "a": "3"}, "devDependencies": {"b": "1"}}', NEW),
    ("r", "sub/package.json", '{"dependencies": ["b", "listed"]}', NEW),
    ("r", "bad/package.json", '{"dependencies": {"invalid": "1"},}', NEW),
    ("r", "node_modules/a/package.json", '{"dependencies": {"inner": "1"}}', NEW),
    ("r", "node_modules/a/index.js", "require('inner')", NEW),
    ("r", "one.js", "require('a'); require('a/sub'); require('./two'); require('fs')", NEW),
    ("r", "one.js", "require('a'); require('a/sub'); require('./two'); require('fs')", NEW),
    ("r", "two.tsx", "import a from 'a'; import c from '@c/d/e'", NEW),
    ("r", "two.mjs", "import 'other-suffix'", NEW), ("r", "TWO.JS", "import 'upper'", NEW), ("r", "no.js", None, NEW),
    ("r", "old.js", "require('old')", OLD),
    ("none", "readme.md", "require('a')", NEW),
]


def test_declared_and_imported(spark):
    files = spark.createDataFrame(FILES, "repo string, path string, content string, collected_at timestamp")
    got = {(r.repo, r.package): (r.declared, r.files) for r in dependency_usage(files).collect()}
    assert got == {("r", "a"): (True, 2), ("r", "unused"): (True, 0), ("r", "b"): (True, 0), ("r", "listed"): (True, 0),
                   ("r", "fs"): (False, 1), ("r", "@c/d"): (False, 1)}
    assert dependency_usage(files.limit(0)).count() == 0
