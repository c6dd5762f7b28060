import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, generate_text
from varve.errors import DestinationError
from varve.llm.model_files import load_model, save_model
from varve.llm.quality import train_quality_model
from varve.llm.toxicity import train_toxicity_model


def train_on_odd_ids(table):
    return train_toxicity_model(
        table, table.selectExpr("doc_id", "doc_id % 2 AS toxic")
    )


@pytest.mark.parametrize("train", [train_quality_model, train_on_odd_ids])
def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, train):
    # The toxic term and the noise tokens are synthetic test data.
    texts = [
        generate_text(n, 80) + " ### grumbletoad" * 20 * (n % 2) for n in range(20)
    ]
    model = train(make_documents_df(spark, enumerate(texts)))
    path = f"{tmp_path}/model.npz"
    save_model(spark, model, path)
    assert (
        load_model(spark, type(model), path)(pa.array(texts)).tolist()
        == model(pa.array(texts)).tolist()
    )
    with pytest.raises(DestinationError):
        save_model(spark, model, path)
