"""Given names by gender and script, as people are recognised by them and renamed with them."""

from __future__ import annotations

NAMES = {key: names.split() for key, names in {
    "female": """
        Adriana Agnes Aisha Alessandra Alexandra Alice Alicia Aline Amanda Amelia Amy Ana Andrea Angela Angelina Anita Anke Anna Anne
        Annette Antonia Audrey Barbara Beatrice Beatriz Bianca Birgit Brenda Bruna Camila Camille Carla Carmen Carol Carolina Caroline
        Catarina Catherine Cecilia Charlotte Chiara Chloe Christina Christine Claire Clara Claudia Cristina Cynthia Daniela Debora Deborah
        Denise Diana Donna Dorothy Edith Elaine Elena Eliane Elisa Elisabeth Eliza Elizabeth Ella Ellen Emily Emma Erika Esther Eva Evelyn
        Fatima Fernanda Fiona Francesca Franziska Gabriela Gabriele Giovanna Gisela Giulia Gloria Greta Hannah Heather Heidi Heike Helen
        Helena Ines Ingrid Irene Isabel Isabella Isabelle Jacqueline Jane Janet Jennifer Jessica Joana Joanna Johanna Josephine Juana Judith
        Julia Juliana Julie Karen Karin Katharina Katherine Kathleen Katrin Kelly Kimberly Larissa Laura Leila Leonie Leticia Lina Linda Lisa
        Lorena Louise Lucia Luciana Lucy Luisa Manon Marcela Margaret Margarita Maria Mariana Marie Marina Marta Martha Martina Mary Megan
        Melissa Mercedes Mia Michelle Miriam Monica Monika Nancy Natalia Natalie Nathalie Nicole Nina Nora Olivia Pamela Patricia Paula Petra
        Pilar Priscila Rachel Raquel Rebecca Regina Renata Renate Rita Roberta Rosa Ruth Sabine Sabrina Samantha Sandra Sara Sarah Sharon
        Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stephanie Susan Susana Susanne Sylvie Tatiana Teresa Theresa Ursula Valentina
        Valeria Vanessa Vera Veronica Virginia Yasmin Zoe""",
    "male": """
        Aaron Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Ali Anderson Andreas Andrew Antoine
        Anthony Antonio Arthur Augusto Benjamin Bernard Bernd Brian Bruno Carl Carlos Charles Christian Christoph Christopher Claude Daniel
        David Dennis Dieter Dirk Donald Douglas Edgar Edoardo Eduardo Edward Emmanuel Enrique Enzo Eric Erik Ernst Fabian Fabio Felipe Felix
        Fernando Filipe Florian Francesco Francisco Franz Frederic Friedrich Gabriel Gary George Georges Gerald Gerhard Gilberto Giovanni
        Giuseppe Gregory Guilherme Guillaume Gustavo Hans Harold Hassan Heinrich Heinz Helmut Henri Henrique Henry Herbert Horst Hugo Ian
        Ibrahim Ignacio Igor Jacob Jacques Jaime James Jan Jason Javier Jean Jeffrey Jens Jeremy Joachim Joaquim Joe Joel Johannes John
        Jonathan Jorge Jose Joseph Joshua Juan Julien Julio Justin Karl Keith Kenneth Kevin Klaus Kurt Larry Laurent Leon Leonardo Lorenzo
        Louis Luca Lucas Luigi Luis Luiz Lukas Manfred Manuel Marc Marcel Marcelo Marco Marcos Mario Mark Markus Martin Mateo Matheus Matthew
        Matthias Maurice Maximilian Michael Michel Miguel Mohammed Muhammad Murilo Nathan Nicholas Nicolas Oliver Omar Oscar Otto Pablo
        Patrick Paul Paulo Pedro Peter Philip Philippe Pierre Rafael Raimundo Ralf Ralph Ramon Raul Raymond Renato Ricardo Richard Robert
        Roberto Rodrigo Roger Roland Ronald Ruben Ryan Samuel Santiago Sebastian Sergio Simon Stefan Stephen Steven Sven Theo Thiago Thomas
        Timothy Tobias Tom Tyler Uwe Vicente Victor Vincent Vincenzo Vinicius Walter Wayne Werner William Wolfgang Xavier Yusuf""",
    "female_accented": """
        Adélaïde Amélie Anaïs Andréa Ângela Antônia Bärbel Célia Chloé Cláudia Débora Élodie Élise Éva Flávia Françoise Hélène Inês Inès Irène
        Jéssica Júlia Letícia Lúcia Luísa Mónica Mônica Márcia María Patrícia Sílvia Sônia Sofía Valéria Verônica Vitória Zoé""",
    "male_accented": """
        Álvaro Andrés André Antônio António Björn César Cláudio Émile Étienne Fábio François Frédéric Flávio Gérard Inácio Jérôme João Joaquín
        Jörg José Júlio Jürgen Léo Luís Márcio Mário Martín Óscar Otávio Raúl René Rémi Sébastien Sérgio Stéphane Tomás Vinícius Víctor""",
    "female_cyrillic": """
        Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Екатерина Елена Елизавета Зоя Инна Ирина Ксения Лариса
        Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Юлия""",
    "male_cyrillic": """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Вячеслав Геннадий Георгий
        Григорий Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман
        Сергей Станислав Степан Фёдор Юрий Яков""",
}.items()}
