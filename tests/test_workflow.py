from roomflow.plans import workflow


def test_winners_are_refitted_applied_and_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "run")
    board = workflow.occupancy_model_run(spark, small_dir, out, replicates=5).collect()
    best = {(r.room_id, r.task): r.model for r in board if r.is_best}
    assert best and all(not m.startswith("outdoor") for m in best.values())
    models = spark.read.parquet(f"{out}/models").collect()
    assert {(m.room_id, m.kind) for m in models} == {(room, model) for (room, _), model in best.items()}
    buckets = workflow.design(spark, small_dir).count()
    predictions = spark.read.parquet(f"{out}/predictions")
    assert predictions.count() == buckets
    fitted = [m.room_id for m in models if m.status == "ok" and m.kind in workflow.REGRESSORS]
    rows = predictions.where(predictions.room_id.isin(fitted))
    assert rows.where("pred is null or pred not between 0 and 45 or pred_p10 > pred_p90").count() == 0
    manifest = {r.room_id: r for r in spark.read.json(f"{out}/manifest").collect()}
    assert all(manifest[room].best_regressor == model for (room, task), model in best.items() if task == "regression")
    for name in ("importance", "physics_bias", "findings"):
        assert spark.read.parquet(f"{out}/{name}").columns
