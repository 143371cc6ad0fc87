-- The 'no items' answer agreeing with the item answers.
SELECT record_id, CASE WHEN "none" IN ('all', 'dnk') AND (coalesce(blanket NOT IN ('none', 'dnk'), true) OR coalesce(sleeping_mat NOT IN ('none', 'dnk'), true) OR coalesce(plastic_sheet NOT IN ('none', 'dnk'), true) OR coalesce(kitchen_utensils NOT IN ('none', 'dnk'), true) OR coalesce(solar_lamp NOT IN ('none', 'dnk'), true) OR coalesce(jerrican NOT IN ('none', 'dnk'), true) OR coalesce(proporting_secure_lock NOT IN ('none', 'dnk'), true)) THEN 'few'
                       WHEN "none" = 'none' AND coalesce(blanket = 'none', false) AND coalesce(sleeping_mat = 'none', false) AND coalesce(plastic_sheet = 'none', false) AND coalesce(kitchen_utensils = 'none', false) AND coalesce(solar_lamp = 'none', false) AND coalesce(jerrican = 'none', false) AND coalesce(proporting_secure_lock = 'none', false) THEN 'all' ELSE "none" END AS none_fixed
FROM interviews
