"""Owner age-band classification from breed1, dog_sex and breed2.

Rows are the registry rows with an owner age band.  Inputs are the codes
of breed1, dog_sex and breed2 from sorted vocabularies over those rows;
the label is the band's code.  The test side is the exact 25 % split by
key hash on entry_id.  Scoring with given weights and all metrics are
Spark expressions and aggregations; training is the data-parallel
trainer of :mod:`brindle.operators.neural`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle import session
from brindle.functions import arrays
from brindle.operators import baselines, encoding, neural, splits
from brindle.operators import relational as rel
from brindle.sources import sinks, tables

INPUTS = ["breed1", "dog_sex", "breed2"]
LABEL = "owner_age_band"
CODES = [f"{c}_code" for c in INPUTS]


@dataclass
class Prepared:
    """Labelled rows with codes, their vocabulary and its size."""
    rows: DataFrame
    vocab: DataFrame
    vocab_size: int


def build_vocabulary(registry: DataFrame, vocab_path: str) -> tuple[DataFrame, int]:
    """Vocabularies of the inputs and the label over the labelled rows,
    written as a table; returns it with its row count."""
    return encoding.write_vocabulary(rel.drop_missing(registry, LABEL), INPUTS + [LABEL], vocab_path)


def prepare(registry: DataFrame, vocab_path: str) -> Prepared:
    """Drop unlabelled rows, build and write the vocabularies, add codes and label.

    The coded rows are written beside the vocabulary (``<vocab_path>_rows``):
    the split and training read them several times.
    """
    labelled = rel.drop_missing(registry, LABEL).select("entry_id", *INPUTS, LABEL)
    vocab, size = build_vocabulary(registry, vocab_path)
    coded = encoding.encode(labelled, vocab, INPUTS, vocab_size=size)
    coded = encoding.encode(coded, vocab, [LABEL], suffix="_label", vocab_size=size)
    coded = coded.withColumnRenamed(f"{LABEL}_label", "label")
    coded = sinks.write_table(coded, vocab_path + "_rows")
    return Prepared(coded, vocab, size)


def prepare_from(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare(tables.registry(spark, data_dir), session.new_output_path(spark, "age_band_vocabulary"))


NUMBERS = ["entry_id", *CODES, "label"]


def with_side(prep: Prepared, columns: list[str] | None = None) -> DataFrame:
    """The labelled rows, or some of their columns, with ``side``: exactly ceil(n/4) test rows."""
    return splits.split_exact(prep.rows.select(columns) if columns else prep.rows, "entry_id", 0.25, "42")


def class_count(prep: Prepared) -> int:
    return prep.vocab.where(F.col("column_name") == LABEL).count()


# ------------------------------------------------------------- encodings

def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted vocabularies of the three inputs and the label."""
    vocab, _ = build_vocabulary(tables.registry(spark, data_dir), session.new_output_path(spark, "age_band_vocabulary"))
    return vocab.select("column_name", "value", F.col("code").cast("int"))


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """breed1, dog_sex and breed2 replaced by their codes."""
    return prepare_from(spark, data_dir).rows.select("entry_id", *[F.col(c).cast("int") for c in CODES])


def target_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner age band and its class id."""
    return prepare_from(spark, data_dir).rows.select("entry_id", LABEL, F.col("label").cast("int"))


def decoded_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes mapped back through the vocabularies (undoes the encoding)."""
    prep = prepare_from(spark, data_dir)
    coded = prep.rows.select("entry_id", *CODES, "label")
    mapping = [(f"{c}_code", c, c) for c in INPUTS] + [("label", LABEL, LABEL)]
    out = encoding.decode(coded, prep.vocab, mapping, vocab_size=prep.vocab_size)
    return out.select("entry_id", *INPUTS, LABEL)


def aligned_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column code frames joined side by side on entry_id.

    The coded rows are written in buckets of entry_id, so neither making the frames
    nor joining them moves rows."""
    prep = prepare_from(spark, data_dir)
    rows = sinks.write_bucketed(prep.rows.select("entry_id", *CODES), session.new_output_path(spark, "age_band_codes"), "entry_id")
    frames = [rows.select("entry_id", F.col(c).cast("int")).distinct() for c in CODES]
    return rel.align_on_key(frames, "entry_id").select("entry_id", *CODES)


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class in class order, with their share of labelled rows."""
    rows = prepare_from(spark, data_dir).rows
    per = rows.groupBy("label", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: the total over classes is a window over k rows.
    total = F.sum("rows").over(Window.partitionBy())
    return per.select(F.col("label").cast("int"), LABEL, F.col("rows").cast("bigint"),
                      (F.col("rows") / total).alias("share"))


def exact_split_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """entry_id and side of every labelled row."""
    labelled = rel.drop_missing(tables.registry(spark, data_dir), LABEL)
    return splits.split_exact(labelled.select("entry_id"), "entry_id", 0.25, "42").select("entry_id", "side")


def sampled_test_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repeatable, uniformly chosen test row with its label."""
    registry = rel.drop_missing(tables.registry(spark, data_dir), LABEL)
    sided = splits.split_exact(registry.select("entry_id", *INPUTS, LABEL), "entry_id", 0.25, "42")
    test = sided.where(F.col("side") == "test")
    return splits.sample_one(test, "entry_id", "7").select("entry_id", *INPUTS, LABEL)


# ------------------------------------------------------ fixed-weight scoring

def weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "mlp_weights")


def scored(prep_rows: DataFrame, net: neural.Network) -> DataFrame:
    return neural.score_table(prep_rows, net, CODES)


def softmax_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = prepare_from(spark, data_dir)
    net = neural.load_network(weights_table(spark, data_dir))
    return scored(prep.rows.select(NUMBERS), net).select("entry_id", "p")


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = prepare_from(spark, data_dir)
    net = neural.load_network(weights_table(spark, data_dir))
    out = scored(prep.rows.select(NUMBERS), net).withColumn("predicted_class", arrays.argmax(F.col("z")))
    out = encoding.decode(out, prep.vocab, [("predicted_class", LABEL, "predicted_band")], vocab_size=prep.vocab_size)
    return out.select("entry_id", "predicted_class", "predicted_band")


def per_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = prepare_from(spark, data_dir)
    net = neural.load_network(weights_table(spark, data_dir))
    out = scored(prep.rows.select(NUMBERS), net)
    return out.select("entry_id", F.col("label").cast("int"),
                      arrays.cross_entropy_logits(F.col("z"), F.col("label"), net.classes).alias("loss_logits"),
                      arrays.cross_entropy_probs(F.col("p"), F.col("label")).alias("loss_probs"))


def predict_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and band for every registry row (codes from labelled rows)."""
    registry = tables.registry(spark, data_dir)
    vocab, size = build_vocabulary(registry, session.new_output_path(spark, "age_band_vocabulary"))
    net = neural.load_network(weights_table(spark, data_dir))
    coded = encoding.encode(registry, vocab, INPUTS, vocab_size=size)
    out = scored(coded.select("entry_id", *CODES), net)
    out = encoding.decode(out, vocab, [("predicted_class", LABEL, "predicted_band")], vocab_size=size)
    return out.select("entry_id", "p", F.col("predicted_class").cast("int"), "predicted_band")


def holdout_metrics(test_scored: DataFrame, k: int | None = None) -> DataFrame:
    """rows, mean loss -log(max(p_y, 1e-7)), class MSE and accuracy in one pass
    (``k``, the class count, unrolls the per-row expressions)."""
    return test_scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(arrays.cross_entropy_probs(F.col("p"), F.col("label"))).alias("loss"),
        F.avg(arrays.class_mse(F.col("p"), F.col("label"), k)).alias("mse"),
        F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("accuracy"))


def _test_scored(spark: SparkSession, data_dir: str, columns: list[str] | None = None):
    """The network and the scored test rows; only ``columns`` travel to the scoring."""
    prep = prepare_from(spark, data_dir)
    net = neural.load_network(weights_table(spark, data_dir))
    test = with_side(prep, columns).where(F.col("side") == "test").drop("side")
    return net, scored(test, net)


def fixed_weight_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    net, ts = _test_scored(spark, data_dir, NUMBERS)
    return holdout_metrics(ts, net.classes)


def report_rows(test_scored: DataFrame, k: int | None = None) -> DataFrame:
    """Per row: decoded inputs and codes, p, p's softmax (probabilities
    treated again as logits, as the printed report does), predicted and
    actual class, loss and that report's loss."""
    return test_scored.select(
        "entry_id", "breed1", F.col("breed1_code").cast("int"), "dog_sex", F.col("dog_sex_code").cast("int"),
        "breed2", F.col("breed2_code").cast("int"), "p", arrays.softmax(F.col("p"), k).alias("p_softmax"),
        F.col("predicted_class").cast("int"), F.col("label").cast("int").alias("actual_class"),
        arrays.cross_entropy_probs(F.col("p"), F.col("label")).alias("loss"),
        arrays.cross_entropy_logits(F.col("p"), F.col("label"), k).alias("loss_reference"))


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    net, ts = _test_scored(spark, data_dir)
    return report_rows(ts, net.classes)


def confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    _, ts = _test_scored(spark, data_dir, NUMBERS)
    return (ts.groupBy(F.col("label").cast("int").alias("actual_class"), F.col("predicted_class").cast("int"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


# ---------------------------------------------------------------- training

def train_on(prep: Prepared, sided: DataFrame, cfg: neural.TrainConfig, work_path: str):
    """Fit the network on the train side; returns (network, history, rounds)."""
    train_rows = sided.where(F.col("side") == "train").select("entry_id", *CODES, "label")
    model = neural.NetworkClassifier(CODES, "label", class_count(prep), "entry_id", cfg, work_path).fit(train_rows)
    return model.network, model.history, model.rounds


def fit_classifier(spark: SparkSession, data_dir: str, cfg: neural.TrainConfig | None = None) -> DataFrame:
    """Train the network on the train side; return and save its weights."""
    prep = prepare_from(spark, data_dir)
    sided = with_side(prep)
    net, _, _ = train_on(prep, sided, cfg or neural.TrainConfig(), session.new_output_path(spark, "age_band_train"))
    return sinks.write_table(net.to_frame(spark), session.new_output_path(spark, "age_band_weights"))


def training_history(spark: SparkSession, data_dir: str, cfg: neural.TrainConfig | None = None) -> DataFrame:
    """Per-epoch training loss, class MSE and accuracy."""
    prep = prepare_from(spark, data_dir)
    _, hist, _ = train_on(prep, with_side(prep), cfg or neural.TrainConfig(),
                          session.new_output_path(spark, "age_band_train"))
    return spark.createDataFrame([(h["epoch"], h["loss"], h["mse"], h["accuracy"]) for h in hist],
                                 "epoch int, loss double, mse double, accuracy double")


def data_parallel_rounds(spark: SparkSession, data_dir: str, cfg: neural.TrainConfig | None = None) -> DataFrame:
    """Per averaging round: shards, rows, loss, accuracy and how far the
    shards' weights spread before averaging."""
    cfg = cfg or neural.TrainConfig(shards=8, epochs_per_round=25)
    prep = prepare_from(spark, data_dir)
    _, _, rounds = train_on(prep, with_side(prep), cfg, session.new_output_path(spark, "age_band_train"))
    return spark.createDataFrame(
        [(r["round"], r["epochs_done"], r["shards"], r["train_rows"], r["loss"], r["accuracy"], r["weight_spread"])
         for r in rounds],
        "round int, epochs_done int, shards int, train_rows long, loss double, accuracy double, weight_spread double")


def classify(prep: Prepared, cfg: neural.TrainConfig, work_root_name: str, spark: SparkSession) -> DataFrame:
    """Encode, split, train and evaluate; writes the sampled test row's
    report before and after training beside the weights."""
    sided = sinks.write_table(with_side(prep), session.new_output_path(spark, f"{work_root_name}_rows"))
    test = sided.where(F.col("side") == "test")
    sample = splits.sample_one(test, "entry_id", "7")
    k = class_count(prep)
    before = report_rows(scored(sample, neural.init_network(len(CODES), k, cfg.seed, cfg.hidden)), k)
    net, _, _ = train_on(prep, sided, cfg, session.new_output_path(spark, f"{work_root_name}_train"))
    after = report_rows(scored(sample, net), k)
    sinks.write_table(before.withColumn("stage", F.lit("before")).unionByName(after.withColumn("stage", F.lit("after"))),
                      session.new_output_path(spark, f"{work_root_name}_sample_report"))
    metrics = holdout_metrics(scored(test, net), k)
    train_rows = sided.where(F.col("side") == "train").count()
    return metrics.select(F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"),
                          F.lit(k).cast("int").alias("classes"), F.col("loss").alias("test_loss"),
                          F.col("mse").alias("test_mse"), F.col("accuracy").alias("test_accuracy"))


def age_band_classification(spark: SparkSession, data_dir: str, cfg: neural.TrainConfig | None = None) -> DataFrame:
    """The whole classifier job on the registry table."""
    return classify(prepare_from(spark, data_dir), cfg or neural.TrainConfig(), "age_band", spark)


def age_band_classification_from_csv(spark: SparkSession, data_dir: str,
                                     cfg: neural.TrainConfig | None = None) -> DataFrame:
    """The classifier job over the registry CSV exports.

    Fields equal to a missing-value token are NULL; other text such as
    'unknown' is a class of its own.  entry_id is parsed as an integer for
    the split hash.
    """
    from brindle.sources import csv_text
    lines = tables.read_table(spark, data_dir, "registry_csv_lines")
    rows = csv_text.scan_na_tokens(lines).drop("file_name")
    prep = prepare(rows, session.new_output_path(spark, "age_band_csv_vocabulary"))
    return classify(prep, cfg or neural.TrainConfig(), "age_band_csv", spark)


def compared_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of standard classifiers of the age band, all on one written split."""
    prep = prepare_from(spark, data_dir)
    rows = with_side(prep).select(*CODES, "label", "side")
    rows = sinks.write_table(rows, session.new_output_path(spark, "age_band_comparison"))
    categories = dict(prep.vocab.groupBy("column_name").agg(F.count("*")).collect())
    return baselines.compare(rows, {f"{c}_code": categories.get(c, 0) for c in INPUTS}, "label", categories.get(LABEL, 0))


# ------------------------------------------------------------------ SQL
# Reference SQL for DuckDB over views named after the tables.  The shared
# parts: labelled rows with a row id, the vocabularies, the codes, the
# exact split and the fixed network as joins over the weights table.

_LABELLED = "l AS (SELECT *, row_number() OVER () AS rid FROM dog_registry WHERE owner_age_band IS NOT NULL)"

_VOCAB = """vocab AS (
  SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT 'breed1' AS column_name, breed1 AS value FROM l
        UNION ALL SELECT DISTINCT 'dog_sex', dog_sex FROM l
        UNION ALL SELECT DISTINCT 'breed2', breed2 FROM l
        UNION ALL SELECT DISTINCT 'owner_age_band', owner_age_band FROM l))"""

_CODES = """enc AS (
  SELECT l.rid, l.entry_id, l.breed1, l.dog_sex, l.breed2, l.owner_age_band,
         b1.code AS breed1_code, sx.code AS dog_sex_code, b2.code AS breed2_code, ab.code AS label
  FROM l
  LEFT JOIN vocab b1 ON b1.column_name = 'breed1' AND b1.value IS NOT DISTINCT FROM l.breed1
  LEFT JOIN vocab sx ON sx.column_name = 'dog_sex' AND sx.value IS NOT DISTINCT FROM l.dog_sex
  LEFT JOIN vocab b2 ON b2.column_name = 'breed2' AND b2.value IS NOT DISTINCT FROM l.breed2
  LEFT JOIN vocab ab ON ab.column_name = 'owner_age_band' AND ab.value = l.owner_age_band)"""

_SPLIT = """sided AS (
  SELECT enc.*, CASE WHEN row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || entry_id::VARCHAR), 1, 8))::BIGINT, entry_id, rid)
                           <= ceil(count(*) OVER () / 4.0) THEN 'test' ELSE 'train' END AS side
  FROM enc)"""


def _network(rows: str) -> str:
    """CTEs scoring the table ``rows`` (rid, breed1_code, dog_sex_code, breed2_code)."""
    return f"""bias AS (SELECT layer, to_unit, sum(value) AS value FROM mlp_weights WHERE from_unit IS NULL GROUP BY 1, 2),
x AS (SELECT rid, 0 AS unit, breed1_code::DOUBLE AS v FROM {rows}
       UNION ALL SELECT rid, 1, dog_sex_code::DOUBLE FROM {rows}
       UNION ALL SELECT rid, 2, breed2_code::DOUBLE FROM {rows}),
h1s AS (SELECT x.rid, w.to_unit AS unit, sum(w.value * x.v) AS s FROM x JOIN mlp_weights w
        ON w.layer = 1 AND w.from_unit = x.unit GROUP BY 1, 2),
h1 AS (SELECT h.rid, h.unit, greatest(h.s + coalesce(b.value, 0), 0) AS v FROM h1s h LEFT JOIN bias b
       ON b.layer = 1 AND b.to_unit = h.unit),
h2s AS (SELECT x.rid, w.to_unit AS unit, sum(w.value * x.v) AS s FROM h1 x JOIN mlp_weights w
        ON w.layer = 2 AND w.from_unit = x.unit GROUP BY 1, 2),
h2 AS (SELECT h.rid, h.unit, greatest(h.s + coalesce(b.value, 0), 0) AS v FROM h2s h LEFT JOIN bias b
       ON b.layer = 2 AND b.to_unit = h.unit),
zs AS (SELECT x.rid, w.to_unit AS unit, sum(w.value * x.v) AS s FROM h2 x JOIN mlp_weights w
       ON w.layer = 3 AND w.from_unit = x.unit GROUP BY 1, 2),
z AS (SELECT h.rid, h.unit, h.s + coalesce(b.value, 0) AS z, max(h.s + coalesce(b.value, 0)) OVER (PARTITION BY h.rid) AS m FROM zs h
      LEFT JOIN bias b ON b.layer = 3 AND b.to_unit = h.unit),
pz AS (SELECT rid, unit, z, m, exp(z - m) / sum(exp(z - m)) OVER (PARTITION BY rid) AS p FROM z),
scored AS (SELECT rid, list(p ORDER BY unit) AS p, list(z ORDER BY unit) AS zl,
                  min(CASE WHEN z = m THEN unit END)::INTEGER AS predicted_class,
                  max(m) + ln(sum(exp(z - m))) AS lse
           FROM pz GROUP BY rid)"""


VOCABULARY_SQL = f"WITH {_LABELLED}, {_VOCAB} SELECT column_name, value, code FROM vocab"

LABEL_CODES_SQL = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}
SELECT entry_id, breed1_code, dog_sex_code, breed2_code FROM enc"""

TARGET_CODES_SQL = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}
SELECT entry_id, owner_age_band, label FROM enc"""

DECODED_CODES_SQL = "SELECT entry_id, breed1, dog_sex, breed2, owner_age_band FROM dog_registry WHERE owner_age_band IS NOT NULL"

ALIGNED_CODES_SQL = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}
SELECT DISTINCT entry_id, breed1_code, dog_sex_code, breed2_code FROM enc"""

CLASS_SIZES_SQL = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}
SELECT label, owner_age_band, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM enc GROUP BY label, owner_age_band"""

EXACT_SPLIT_SQL = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}, {_SPLIT}
SELECT entry_id, side FROM sided"""

SAMPLED_TEST_ROW_SQL = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}, {_SPLIT}
SELECT entry_id, breed1, dog_sex, breed2, owner_age_band FROM sided WHERE side = 'test'
ORDER BY ('0x' || substr(md5('7:' || entry_id::VARCHAR), 1, 8))::BIGINT, entry_id LIMIT 1"""

SOFTMAX_SQL = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}, {_network('enc')}
SELECT enc.entry_id, scored.p FROM enc JOIN scored ON enc.rid = scored.rid"""

PREDICTED_CLASSES_SQL = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}, {_network('enc')}
SELECT enc.entry_id, scored.predicted_class, v.value AS predicted_band
FROM enc JOIN scored ON enc.rid = scored.rid
LEFT JOIN vocab v ON v.column_name = 'owner_age_band' AND v.code = scored.predicted_class"""

PER_ROW_LOSSES_SQL = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}, {_network('enc')}
SELECT enc.entry_id, enc.label, scored.lse - scored.zl[enc.label + 1] AS loss_logits,
       -ln(greatest(scored.p[enc.label + 1], 1e-7)) AS loss_probs
FROM enc JOIN scored ON enc.rid = scored.rid"""

PREDICT_ALL_ROWS_SQL = f"""WITH {_LABELLED}, {_VOCAB},
a AS (SELECT r.*, row_number() OVER () AS rid, b1.code AS breed1_code, sx.code AS dog_sex_code, b2.code AS breed2_code
      FROM dog_registry r
      LEFT JOIN vocab b1 ON b1.column_name = 'breed1' AND b1.value IS NOT DISTINCT FROM r.breed1
      LEFT JOIN vocab sx ON sx.column_name = 'dog_sex' AND sx.value IS NOT DISTINCT FROM r.dog_sex
      LEFT JOIN vocab b2 ON b2.column_name = 'breed2' AND b2.value IS NOT DISTINCT FROM r.breed2),
known AS (SELECT * FROM a WHERE breed1_code IS NOT NULL AND dog_sex_code IS NOT NULL AND breed2_code IS NOT NULL),
{_network('known')}
SELECT a.entry_id, scored.p, scored.predicted_class, v.value AS predicted_band
FROM a LEFT JOIN scored ON a.rid = scored.rid
LEFT JOIN vocab v ON v.column_name = 'owner_age_band' AND v.code = scored.predicted_class"""

_TEST_SCORED = f"""WITH {_LABELLED}, {_VOCAB}, {_CODES}, {_SPLIT},
test AS (SELECT * FROM sided WHERE side = 'test'), {_network('test')},
ts AS (SELECT test.*, scored.p, scored.predicted_class FROM test JOIN scored ON test.rid = scored.rid)"""

FIXED_WEIGHT_METRICS_SQL = f"""{_TEST_SCORED}
SELECT count(*)::BIGINT AS rows, avg(-ln(greatest(p[label + 1], 1e-7))) AS loss,
       avg(list_sum(list_transform(p, lambda q: (label - q) * (label - q))) / len(p)) AS mse,
       avg(CASE WHEN predicted_class = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM ts"""

CONFUSION_SQL = f"""{_TEST_SCORED}
SELECT label AS actual_class, predicted_class, count(*)::BIGINT AS rows FROM ts GROUP BY 1, 2"""

PREDICTION_REPORT_SQL = f"""{_TEST_SCORED},
sm AS (SELECT *, list_transform(p, lambda q: exp(q - list_max(p))) AS e FROM ts)
SELECT entry_id, breed1, breed1_code, dog_sex, dog_sex_code, breed2, breed2_code, p,
       list_transform(e, lambda q: q / list_sum(e)) AS p_softmax, predicted_class, label AS actual_class,
       -ln(greatest(p[label + 1], 1e-7)) AS loss,
       list_max(p) + ln(list_sum(e)) - p[label + 1] AS loss_reference
FROM sm"""
