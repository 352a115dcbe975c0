SELECT brand_desc, goal, year, sk_goal FROM goal_members
UNION ALL
SELECT NULL, 0.0, -1, -1
