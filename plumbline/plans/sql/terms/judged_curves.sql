-- Every prediction with the positions at which its amounts and probabilities fail to rise.
SELECT
    *,
    [
        i FOR i IN range(1, len(points) + 1)
        IF points[i].amount <= list_max([0.0::DOUBLE] || [p.amount FOR p IN points[:i - 1]])
    ] AS bad_amounts,
    [
        i FOR i IN range(1, len(points) + 1)
        IF points[i].probability
            <= list_max([90.0::DOUBLE] || [p.probability FOR p IN points[:i - 1]])
    ] AS bad_chances
FROM (SELECT *, coalesce(predictions, []) AS points FROM offer_predictions)
