"""Identity resolution over raw lead records.

* ``exact_matches``  - pairs of leads sharing a normalised email or phone.
* ``fuzzy_matches``  - scored candidate pairs from similar names and contacts.
* ``stitch``         - connected components of the match graph: one person id
                       (the smallest lead id) per component.
* ``merge_records``  - one golden record per person.

Stitching never builds pairs: each lead links to the smallest lead sharing a
value ("star" edges, linear in the leads), and components are closed by
iterated min-label propagation, checkpointed every round so lineage stays
short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.contact import is_blank, normalized_email, normalized_phone
from eventide.operators.dedup import raw_records
from eventide.session import enable_checkpointing

MAX_ROUNDS = 64


def contact_keys(leads: DataFrame) -> DataFrame:
    """Distinct ``(lead_id, kind, value)`` for every normalised email and phone of a lead."""
    email = leads.select("lead_id", F.lit("email").alias("kind"), normalized_email(F.col("email")).alias("value"))
    phone = leads.select("lead_id", F.lit("phone").alias("kind"), normalized_phone(F.col("phone")).alias("value"))
    return email.unionByName(phone).where(F.col("value").isNotNull() & F.col("lead_id").isNotNull()).distinct()


def exact_matches(leads: DataFrame) -> DataFrame:
    """Unordered pairs ``lead_a < lead_b`` sharing a normalised email or phone.

    The output lists every pair, so its size is the sum of squared group sizes;
    the join is on ``(kind, value)`` after reducing each group to distinct
    leads. ``stitch`` does not use these pairs.
    """
    keys = contact_keys(leads)
    a = keys.select(F.col("lead_id").alias("lead_a"), "kind", "value")
    b = keys.select(F.col("lead_id").alias("lead_b"), "kind", "value")
    pairs = a.join(b, ["kind", "value"]).where(F.col("lead_a") < F.col("lead_b"))
    return pairs.groupBy("lead_a", "lead_b").agg(
        F.max(F.col("kind") == "email").alias("by_email"), F.max(F.col("kind") == "phone").alias("by_phone")
    )


def star_edges(leads: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` from each lead to the smallest lead sharing one of its values."""
    keys = contact_keys(leads)
    hub = keys.groupBy("kind", "value").agg(F.min("lead_id").alias("dst"))
    return keys.join(hub, ["kind", "value"]).where(F.col("lead_id") != F.col("dst")).select(
        F.col("lead_id").alias("src"), "dst"
    ).distinct()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, component)`` with the component named by its smallest node.

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label. Labels only decrease, so the
    loop stops when a round changes nothing; reaching ``max_rounds`` raises.
    """
    enable_checkpointing(spark)
    undirected = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = undirected.distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        via_edges = undirected.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("nbr")
        )
        proposed = labels.join(via_edges.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least("label", "nbr").alias("label")
        )
        jumped = proposed.alias("p").join(
            proposed.select(F.col("node").alias("l"), F.col("label").alias("ll")), F.col("p.label") == F.col("l"), "left"
        ).select("node", F.least("label", "ll").alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def stitch(spark: SparkSession, leads: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(lead_id, person_id)`` for every distinct lead; person id = smallest linked lead id."""
    nodes = leads.where(F.col("lead_id").isNotNull()).select(F.col("lead_id").alias("node"))
    comp = connected_components(spark, nodes, star_edges(leads), max_rounds)
    return comp.select(F.col("node").alias("lead_id"), F.col("component").alias("person_id"))


def merged_persons(spark: SparkSession, earlier: DataFrame, all_leads: DataFrame) -> DataFrame:
    """Persons that new records formed by joining two or more earlier persons.

    Stitches the earlier records and all records, and keeps each current
    person whose leads belonged to more than one earlier person; their
    journeys and golden records must be rebuilt. Returns the current person,
    the earlier person ids it absorbed (sorted) and its lead count.
    """
    before = stitch(spark, earlier).withColumnRenamed("person_id", "earlier_person_id")
    now = stitch(spark, all_leads)
    j = now.join(before, "lead_id", "left")
    g = j.groupBy("person_id").agg(
        F.array_sort(F.collect_set("earlier_person_id")).alias("earlier_person_ids"),
        F.count(F.lit(1)).alias("leads"),
    )
    return g.where(F.size("earlier_person_ids") >= 2)


MERGED_FIELDS = ("name", "email", "phone", "company", "segment", "channel")


def merge_records(leads: DataFrame, persons: DataFrame) -> DataFrame:
    """One golden record per person: latest non-blank value per field.

    Latest means greatest ``(event_timestamp, source_id)`` among the person's
    records where the field is filled. Each field is a ``max_by`` with a null
    ordering key for blank values, so the whole merge is one hash aggregate.
    """
    recs = raw_records(leads).join(persons, "lead_id")
    order = F.struct("event_timestamp", "source_id")
    fields = [F.max_by(f, F.when(~is_blank(F.col(f)), order)).alias(f) for f in MERGED_FIELDS]
    return recs.groupBy("person_id").agg(
        *fields,
        F.count_distinct("lead_id").alias("lead_count"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


# --------------------------------------------------------------------------- probabilistic matching

FUZZY_WEIGHTS = {"name": 4.0, "company": 2.0, "email_local": 3.0, "phone_tail": 3.0}
FUZZY_THRESHOLD = 6.0


def _profile(leads: DataFrame) -> DataFrame:
    latest = raw_records(leads)
    name = F.lower(F.trim(F.col("name")))
    return latest.where(F.col("lead_id").isNotNull()).select(
        "lead_id",
        name.alias("name_n"),
        F.lower(F.trim(F.col("company"))).alias("company_n"),
        F.split(normalized_email(F.col("email")), "@").getItem(0).alias("email_local"),
        F.substring(normalized_phone(F.col("phone")), -7, 7).alias("phone_tail"),
    ).distinct()


def name_variants(name):
    """The name and every string made by deleting one of its characters.

    Two names within one substitution, insertion, deletion or swap of adjacent
    letters share at least one variant, so joining on variants finds them
    without ever comparing names that share none.
    """
    n = F.length(name)
    return F.transform(
        F.sequence(F.lit(0), n),
        lambda i: F.concat(F.substr(name, F.lit(1), i), F.substr(name, i + 2)),
    )


def fuzzy_matches(leads: DataFrame, weights: dict[str, float] | None = None,
                  threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Scored lead pairs from summed field-agreement weights (Fellegi-Sunter style).

    Names agree if they share a one-deletion variant (see ``name_variants``),
    which covers one edit and a swap of adjacent letters. With the default
    weights a pair reaches the threshold by its name and one other field, or by
    email local part and phone together; candidates are joined on exactly
    these keys, so every pair that meets is worth scoring. Leads with several
    records give one row per pair, with its best score.
    """
    w = dict(FUZZY_WEIGHTS, **(weights or {}))
    p = _profile(leads)
    named = p.where(F.length("name_n") > 0)
    variants = named.select("lead_id", F.explode(name_variants(F.col("name_n"))).alias("variant"))
    fields = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value"))
                       for k in ("company_n", "email_local", "phone_tail")])
    values = named.select("lead_id", F.explode(fields).alias("f")).where(F.length("f.value") > 0).select(
        "lead_id", "f.kind", "f.value")
    by_name = variants.join(values, "lead_id").select(
        "lead_id", F.concat_ws("\n", "variant", "kind", "value").alias("key"))
    by_contact = p.where((F.length("email_local") > 0) & (F.length("phone_tail") > 0)).select(
        "lead_id", F.concat_ws("\n", "email_local", "phone_tail").alias("key"))
    blocks = by_name.union(by_contact).distinct()
    cand = blocks.alias("x").join(blocks.alias("y"), "key").where(
        F.col("x.lead_id") < F.col("y.lead_id")
    ).select(F.col("x.lead_id").alias("lead_a"), F.col("y.lead_id").alias("lead_b")).distinct()
    a = p.select(*[F.col(c).alias(c + "_a") for c in p.columns])
    b = p.select(*[F.col(c).alias(c + "_b") for c in p.columns])
    pairs = cand.join(a, F.col("lead_a") == F.col("lead_id_a")).join(b, F.col("lead_b") == F.col("lead_id_b"))
    same = lambda c: (F.col(f"{c}_a") == F.col(f"{c}_b")) & (F.length(f"{c}_a") > 0)
    agree = {
        "name": F.arrays_overlap(name_variants(F.col("name_n_a")), name_variants(F.col("name_n_b"))),
        "company": same("company_n"), "email_local": same("email_local"), "phone_tail": same("phone_tail"),
    }
    score = sum((F.when(agree[k], F.lit(w[k])).otherwise(F.lit(0.0)) for k in agree), F.lit(0.0))
    fields_hit = F.array_compact(F.array(*[F.when(agree[k], F.lit(k)) for k in agree]))
    scored = pairs.select("lead_a", "lead_b", F.struct(score.alias("score"), fields_hit.alias("agreeing_fields")).alias("s"))
    best = scored.groupBy("lead_a", "lead_b").agg(F.max("s").alias("s")).select("lead_a", "lead_b", "s.*")
    return best.where(F.col("score") >= threshold)
