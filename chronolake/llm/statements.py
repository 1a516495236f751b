"""Brute-force reference implementations of four queries in DuckDB SQL, over views named after the corpus tables."""

_WORDS = r"'[^\x20\x09-\x0D]+'"
_REACHABLE = """
reachable(node, other) as (
    select node, node from nodes
    union
    select reachable.node, links.b from reachable join links on links.a = reachable.other
),
components as (select node, min(other) as component_id from reachable group by node)
"""

EXACT_DUPLICATE_GROUPS = r"""
with texts as (
    select doc_id, length(coalesce(text, '')) as chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
    from documents
)
select doc_id,
       first_value(doc_id) over (partition by text_sha256 order by chars desc, doc_id) as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       doc_id = keep_id as kept,
       text_sha256
from texts
"""

NEAR_DUPLICATE_GROUPS = f"""
with recursive lowered as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
),
split as (select doc_id, regexp_extract_all(text, {_WORDS}) as words from lowered),
nodes as (
    select doc_id as node,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          for i in range(1, 1 + greatest(len(words) - 4, least(len(words), 1)))]) as shingles
    from split
),
entries as (select node, len(shingles) as size, unnest(shingles) as shingle from nodes),
links as (
    select x.node as a, y.node as b
    from entries x join entries y using (shingle)
    group by x.node, y.node, x.size, y.size
    having 100 * count(*) >= 75 * (x.size + y.size - count(*))
),
{_REACHABLE}
select node as doc_id, len(shingles) as n_shingles, component_id, node = component_id as kept
from nodes join components using (node)
"""

REPEATED_PASSAGE_REMOVAL = f"""
with split as (select doc_id, regexp_extract_all(coalesce(text, ''), {_WORDS}) as words from documents),
windows as (
    select doc_id, unnest(range(1, len(words) - 18)) as start,
           unnest([array_to_string(words[i:i + 19], ' ') for i in range(1, len(words) - 18)]) as content
    from split
),
repeats as (select * from windows qualify row_number() over (partition by content order by doc_id, start) > 1),
covered as (select distinct doc_id, unnest(range(start, start + 20)) as place from repeats),
placed as (select doc_id, unnest(range(1, len(words) + 1)) as place, unnest(words) as word from split),
kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as text
    from placed anti join covered using (doc_id, place)
    group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
       sha256(coalesce(text, '')) as kept_sha256
from split left join kept using (doc_id)
"""

EMBEDDING_DUPLICATE_GROUPS = f"""
with recursive nodes as (select vec_id as node, label, embedding::double[] as vector from embeddings),
usable as materialized (
    select * from nodes
    where len([x for x in vector if isfinite(x)]) = len(vector) and len([x for x in vector if x != 0]) > 0
),
comparable as materialized (
    select x.node as a, y.node as b, x.vector as u, y.vector as v
    from usable x join usable y on x.label = y.label and len(x.vector) = len(y.vector) and x.node != y.node
),
links as (select a, b from comparable where list_cosine_similarity(u, v) >= 0.98),
{_REACHABLE}
select node as vec_id, (select count(*) from links where a = node) as n_links, component_id,
       node = component_id as kept
from components
"""
