-- The keys under which pages give a title in another language or script.
SELECT unnest([
    'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
    'Japanese', 'Literally', 'Mandarin', 'McCune-Reischauer', 'Original title', 'Polish',
    'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish'
]) AS field
