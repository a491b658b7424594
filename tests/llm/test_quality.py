import numpy as np
from pyspark.sql import functions as F
from rows import documents, empty

from tidewater.llm import quality
from tidewater.llm.quality import UNSURE, label_model, train_quality_model, votes, with_quality


def test_label_model_learns_whom_to_trust():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.8
    right = [0.97, 0.9, 0.9, 0.6]
    cast = np.stack([np.where(rng.random(len(truth)) < p, truth, ~truth) * 2 for p in right], axis=1)
    cast[rng.random(cast.shape) < 0.2] = UNSURE
    patterns, which, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    good = label_model(patterns, counts.astype(float))[which.ravel()] > 0.5
    majority = (cast - 1).sum(axis=1) > 0
    assert (good == truth).mean() > 0.95 > (majority == truth).mean() - 0.02


# Invented prose and invented junk in languages that the training documents don't have.
FOREIGN = {
    "ru": ("Комиссия сообщила, что причину задержки установить не удалось, и что подробный доклад будет представлен до конца месяца. Жители посёлка ждали открытия моста всю зиму.", "КУПИ СЕЙЧАС!!! $$$ СКИДКА 90% >>> ЖМИ ЖМИ ЖМИ ЖМИ <<< ДЁШЕВО!!! КУПИ КУПИ КУПИ КУПИ ### 100% БЕСПЛАТНО!!! @@@ "),
    "hi": ("समिति ने कहा कि देरी का कारण अभी पता नहीं चल सका है और महीने के अंत तक इस पर एक विस्तृत रिपोर्ट दी जाएगी। गाँव के लोग पूरी सर्दी पुल के खुलने का इंतज़ार करते रहे।", "अभी खरीदें!!! $$$ छूट 90% >>> क्लिक क्लिक क्लिक क्लिक <<< सस्ता!!! खरीदें खरीदें खरीदें खरीदें ### 100% मुफ़्त!!! @@@ "),
    "pl": ("Komisja poinformowała, że nie udało się ustalić przyczyny opóźnienia, a do końca miesiąca zostanie przedstawiony szczegółowy raport. Mieszkańcy wsi przez całą zimę czekali na otwarcie mostu.", "KUP TERAZ!!! $$$ ZNIŻKA 90% >>> KLIKNIJ KLIKNIJ KLIKNIJ <<< TANIO!!! KUP KUP KUP KUP KUP ### 100% ZA DARMO!!! @@@ "),
    "zh": ("委员会表示，目前还无法查明延误的原因，并将在本月底之前提交一份详细的报告，供各方参考。村里的居民整个冬天都在等待大桥重新开放。工程师说，等到春天冰雪融化以后，施工将会继续进行。", "立即购买!!! $$$ 折扣 90% >>> 点击 点击 点击 点击 点击 <<< 便宜!!! 购买 购买 购买 购买 ### 100% 免费!!! @@@ "),
}


def test_held_out_labels(spark, data_root):
    """Trained on one set of documents without labels, tested on labelled ones of another and
    on other languages."""
    read = lambda size, name: spark.read.parquet(f"{data_root}/{size}/{name}.parquet")
    model = train_quality_model(read("sf0.1", "documents").where("doc_id >= 1000"))
    scored = with_quality(read("sf0.01", "documents"), model=model).join(read("sf0.01", "labels").withColumnRenamed("quality", "label"), "doc_id").collect()
    kept = {label: np.mean([r.quality >= 0.5 for r in scored if r.label == label]) for label in (0, 1)}
    assert kept[1] > 0.98 and kept[0] < 0.2
    for language, (prose, junk) in FOREIGN.items():
        assert model.score(prose) > 0.8 and model.score(junk * 2) < 0.4, language


def test_training_sample_does_not_shrink_with_copies(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality, "fit_linear", lambda features, target: sizes.append(len(features)) or (np.zeros(features.shape[1]), 0.0))
    texts = lambda rows, distinct: spark.range(rows).select(F.concat(F.lit("invented text number "), F.col("id") % distinct).alias("text"))
    for rows, distinct in ((100_000, 10), (20_000, 1000), (3000, 3000)):
        train_quality_model(texts(rows, distinct), training_rows=200)
    assert sizes == [10, 200, 200]


def test_odd_rows(spark):
    assert votes(None) == votes("") == votes("few words") == [UNSURE] * 8
    docs = documents(spark)
    rows = with_quality(docs).collect()
    assert len(rows) == 16 and all(0 <= r.quality <= 1 for r in rows)
    assert with_quality(empty(spark)).count() == 0
