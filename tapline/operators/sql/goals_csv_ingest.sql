SELECT brand_desc, goal, year FROM brand_goals
