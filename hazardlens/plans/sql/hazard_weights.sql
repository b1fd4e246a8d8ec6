-- Blend weights per hazard (bias, climate, history, hazard signal) and profile hazard order.
SELECT * FROM (VALUES
    ('malaria', 1, 0.35, 0.35, 0.20, 0.10),
    ('cholera', 2, 0.25, 0.25, 0.25, 0.25),
    ('dengue', 3, 0.30, 0.35, 0.25, 0.10),
    ('floods', 4, 0.20, 0.35, 0.10, 0.35),
    ('drought', 5, 0.25, 0.35, 0.10, 0.30)
) AS t(hazard, hazard_order, w0, w1, w2, w3)
